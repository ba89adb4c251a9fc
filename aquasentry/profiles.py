"""Fixed telemetry schemas ("profiles") of the supported plants.

A profile names a table's reading columns in order, its flag (string) columns,
its label column and rule, and how missing readings are handled before
training.  Column order matters: CSV sources bind cells by position and the
feature vector is assembled in profile order.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Analog readings of the plant profile, in table order (before the flags).
PLANT_ANALOGS_HEAD = [
    "Treat_Level2",
    "Treat_Level1",
    "Treat_CurrentVolume",
    "Dam_Level",
    "Dam_CurrentVolume",
    "Treat_PumpFlowLiterMin",
]
# On/off actuator flags of the plant profile, in table order.
PLANT_FLAGS = [
    "Treat_Pump3",
    "Treat_Pump2",
    "Treat_Pump1",
    "Treat_LimitSwitch1",
    "Dam_Pump3",
    "Dam_Pump2",
    "Dam_Pump1",
    "Dam_LimitSwitch",
]
PLANT_ID = "Treat_ScenarioID"
PLANT_CHLOR = "Dam_Chlor_Raw"
PLANT_LABEL = "label"

# The seven analog readings that must be present for a row to be scored.
PLANT_ANALOGS = PLANT_ANALOGS_HEAD + [PLANT_CHLOR]
# The 17 plant columns in table order.
PLANT_COLUMNS = [PLANT_ID] + PLANT_ANALOGS_HEAD + PLANT_FLAGS + [PLANT_CHLOR, PLANT_LABEL]
# Encoded flag columns carry this suffix.
FLAG_SUFFIX = "Index"
PLANT_FLAG_INDEXES = [f + FLAG_SUFFIX for f in PLANT_FLAGS]
# The 15 detector features: seven analogs, then the eight encoded flags.
PLANT_FEATURES = PLANT_ANALOGS + PLANT_FLAG_INDEXES


def plant_schema() -> T.StructType:
    """The 17-column plant record: doubles for readings, id and label, strings for flags."""
    fields = []
    for name in PLANT_COLUMNS:
        dtype = T.StringType() if name in PLANT_FLAGS else T.DoubleType()
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


# process16: 16 readings of dam, tanks and chlorination, then a text label.
PROCESS16_READINGS = "DL DP TL TF TP EL EF EP CL CPF CVF CP CV TKL TVF TV".split()

# SWaT-style plant: the 51 distinct sensors and actuators in table order.
SWAT_READINGS = """
FIT101 LIT101 MV101 P101 P102 AIT201 AIT202 AIT203 FIT201 MV201 P201 P202 P203 P204 P205 P206
DPIT301 FIT301 LIT301 MV301 MV302 MV303 MV304 P301 P302 AIT401 AIT402 FIT401 LIT401 P401 P402 P403
P404 UV401 AIT501 AIT502 AIT503 AIT504 FIT501 FIT502 FIT503 FIT504 P501 P502 PIT501 PIT502 PIT503
FIT601 P601 P602 P603
""".split()

# WADI-style plant: the 127 readings in table order.  Tag names that begin
# with a digit carry an 'S' prefix so that they are plain identifiers.
WADI_READINGS = """
S1_AIT_001_PV S1_AIT_002_PV S1_AIT_003_PV S1_AIT_004_PV S1_AIT_005_PV S1_FIT_001_PV S1_LS_001_AL
S1_LS_002_AL S1_LT_001_PV S1_MV_001_STATUS S1_MV_002_STATUS S1_MV_003_STATUS S1_MV_004_STATUS
S1_P_001_STATUS S1_P_002_STATUS S1_P_003_STATUS S1_P_004_STATUS S1_P_005_STATUS S1_P_006_STATUS
S2_DPIT_001_PV S2_FIC_101_CO S2_FIC_101_PV S2_FIC_101_SP S2_FIC_201_CO S2_FIC_201_PV S2_FIC_201_SP
S2_FIC_301_CO S2_FIC_301_PV S2_FIC_301_SP S2_FIC_401_CO S2_FIC_401_PV S2_FIC_401_SP S2_FIC_501_CO
S2_FIC_501_PV S2_FIC_501_SP S2_FIC_601_CO S2_FIC_601_PV S2_FIC_601_SP S2_FIT_001_PV S2_FIT_002_PV
S2_FIT_003_PV S2_FQ_101_PV S2_FQ_201_PV S2_FQ_301_PV S2_FQ_401_PV S2_FQ_501_PV S2_FQ_601_PV S2_LS_001_AL
S2_LS_002_AL S2_LS_101_AH S2_LS_101_AL S2_LS_201_AH S2_LS_201_AL S2_LS_301_AH S2_LS_301_AL S2_LS_401_AH
S2_LS_401_AL S2_LS_501_AH S2_LS_501_AL S2_LS_601_AH S2_LS_601_AL S2_LT_001_PV S2_LT_002_PV S2_MCV_007_CO
S2_MCV_101_CO S2_MCV_201_CO S2_MCV_301_CO S2_MCV_401_CO S2_MCV_501_CO S2_MCV_601_CO S2_MV_001_STATUS
S2_MV_002_STATUS S2_MV_003_STATUS S2_MV_004_STATUS S2_MV_005_STATUS S2_MV_006_STATUS S2_MV_009_STATUS
S2_MV_101_STATUS S2_MV_201_STATUS S2_MV_301_STATUS S2_MV_401_STATUS S2_MV_501_STATUS S2_MV_601_STATUS
S2_P_001_STATUS S2_P_002_STATUS S2_P_003_SPEED S2_P_003_STATUS S2_P_004_SPEED S2_P_004_STATUS S2_PIC_003_CO
S2_PIC_003_PV S2_PIC_003_SP S2_PIT_001_PV S2_PIT_002_PV S2_PIT_003_PV S2_SV_101_STATUS S2_SV_201_STATUS
S2_SV_301_STATUS S2_SV_401_STATUS S2_SV_501_STATUS S2_SV_601_STATUS S2A_AIT_001_PV S2A_AIT_002_PV
S2A_AIT_003_PV S2A_AIT_004_PV S2B_AIT_001_PV S2B_AIT_002_PV S2B_AIT_003_PV S2B_AIT_004_PV S3_AIT_001_PV
S3_AIT_002_PV S3_AIT_003_PV S3_AIT_004_PV S3_AIT_005_PV S3_FIT_001_PV S3_LS_001_AL S3_LT_001_PV
S3_MV_001_STATUS S3_MV_002_STATUS S3_MV_003_STATUS S3_P_001_STATUS S3_P_002_STATUS S3_P_003_STATUS
S3_P_004_STATUS LEAK_DIFF_PRESSURE PLANT_START_STOP_LOG TOTAL_CONS_REQUIRED_FLOW
""".split()

# The 20 WADI readings that the reduced profile leaves out.
WADI_REDUCED_DROPPED = """
S1_AIT_001_PV S1_AIT_003_PV S1_AIT_004_PV S1_AIT_005_PV S1_LT_001_PV S2_PIT_001_PV S2_SV_101_STATUS
S2_SV_201_STATUS S2_SV_301_STATUS S2_SV_401_STATUS S2_SV_501_STATUS S2_SV_601_STATUS S2A_AIT_001_PV
S2A_AIT_003_PV S2A_AIT_004_PV S2B_AIT_001_PV S2B_AIT_002_PV S2B_AIT_003_PV S2B_AIT_004_PV S3_AIT_005_PV
""".split()
WADI_REDUCED_READINGS = [c for c in WADI_READINGS if c not in set(WADI_REDUCED_DROPPED)]


@dataclass(frozen=True)
class Profile:
    """How one telemetry table is turned into labelled feature rows.

    ``label_rule`` is ``"double"`` (label already 0.0/1.0), ``"int"`` (integer
    label cast to double) or ``"text"`` (0.0 exactly for ``normal_text``, else
    1.0).  ``missing`` is the policy for null/NaN readings before training:
    ``"drop"`` leaves such rows out, ``"zero"`` replaces them by 0.0.
    ``train_share`` is the keyed split's train fraction.
    """

    name: str
    table: str
    readings: tuple
    label: str
    label_rule: str
    missing: str = "drop"
    train_share: float = 0.8
    normal_text: str = "Normal"
    hidden: tuple = (32, 16)
    mlp_layers: tuple = field(default=())

    def __post_init__(self):
        if self.label in self.readings:
            raise ValueError(f"profile {self.name}: the label {self.label} may not be a feature")

    @property
    def n_features(self) -> int:
        return len(self.readings)

    def layers(self) -> list:
        """Perceptron layer sizes: inputs, hidden layers, two classes."""
        if self.mlp_layers:
            return list(self.mlp_layers)
        return [self.n_features, *self.hidden, 2]


PROFILES = {
    "process16": Profile(
        name="process16",
        table="process16_readings",
        readings=tuple(PROCESS16_READINGS),
        label="label",
        label_rule="text",
        mlp_layers=(16, 5, 4, 2),
    ),
    "swat": Profile(
        name="swat",
        table="swat_readings",
        readings=tuple(SWAT_READINGS),
        label="label",
        label_rule="int",
    ),
    "wadi_reduced": Profile(
        name="wadi_reduced",
        table="wadi_readings",
        readings=tuple(WADI_REDUCED_READINGS),
        label="Attack",
        label_rule="int",
        missing="zero",
        train_share=0.7,
    ),
    "wadi_full": Profile(
        name="wadi_full",
        table="wadi_readings",
        readings=tuple(WADI_READINGS),
        label="Attack",
        label_rule="int",
        missing="zero",
        train_share=0.7,
    ),
}
