from aquasentry import profiles as P


def test_profile_sizes_and_order(spark, sf001):
    assert len(P.PLANT_COLUMNS) == 17 and len(P.PLANT_FEATURES) == 15
    assert P.PLANT_FEATURES[:7] == P.PLANT_ANALOGS and P.PLANT_FEATURES[7:] == [f + "Index" for f in P.PLANT_FLAGS]
    assert len(P.PROCESS16_READINGS) == 16 and len(P.SWAT_READINGS) == 51
    assert len(P.WADI_READINGS) == 127 and len(P.WADI_REDUCED_READINGS) == 107
    kept = [c for c in P.WADI_READINGS if c in set(P.WADI_REDUCED_READINGS)]
    assert kept == P.WADI_REDUCED_READINGS
    for name, profile in P.PROFILES.items():
        table = spark.read.parquet(f"{sf001}/{profile.table}.parquet")
        assert table.columns[2:2 + profile.n_features] == list(profile.readings) or name == "wadi_reduced"
        assert profile.label in table.columns and profile.label not in profile.readings
    assert P.PROFILES["process16"].layers() == [16, 5, 4, 2]
    assert P.PROFILES["wadi_full"].layers() == [127, 32, 16, 2]
    assert [f.name for f in P.plant_schema().fields] == P.PLANT_COLUMNS
