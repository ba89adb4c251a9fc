"""Classifier presets and the saved scoring unit.

A detector is one ``PipelineModel`` that carries everything needed to score a
raw row, so that tables and streams are scored identically:

1. a ``SQLTransformer`` that encodes flags, applies the missing-reading
   policy and marks whether the row can be scored;
2. a ``SQLTransformer`` that makes safe feature copies (0.0 where the row
   cannot be scored, so no model ever sees null, NaN or a negative count);
3. a ``VectorAssembler`` over the safe copies;
4. the classifier;
5. a ``SQLTransformer`` that nulls ``prediction``, ``probability`` and
   ``rawPrediction`` of rows that could not be scored and drops the helpers.

All stages are stock MLlib, save without custom code and run on
streaming DataFrames.  Scoring is a narrow projection: no shuffle and no
Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aquasentry.profiles import FLAG_SUFFIX

SEED = 1234
MODEL_NAMES = ["logreg", "decision_tree", "random_forest", "gbt", "linear_svc", "naive_bayes", "mlp"]

_PRED, _RAW, _PROB, _OK = "_prediction", "_raw_prediction", "_probability", "_scorable"


def preset(name: str, n_features: int | None = None, layers: Sequence | None = None, label_col: str = "label"):
    """A configured, unfitted estimator for one of the model families.

    ``logreg_multinomial`` is the streaming detector's softmax regression;
    its prediction is the class of highest probability.  The others are the
    comparison presets.
    """
    common = dict(featuresCol="features", labelCol=label_col, predictionCol=_PRED)
    prob = dict(probabilityCol=_PROB, rawPredictionCol=_RAW)
    if name == "logreg_multinomial":
        return LogisticRegression(maxIter=10, regParam=1e-5, elasticNetParam=0.1, family="multinomial", **common, **prob)
    if name == "logreg":
        return LogisticRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8, **common, **prob)
    if name == "decision_tree":
        return DecisionTreeClassifier(maxDepth=5, seed=SEED, **common, **prob)
    if name == "random_forest":
        return RandomForestClassifier(numTrees=20, maxDepth=5, seed=SEED, **common, **prob)
    if name == "gbt":
        gbt = GBTClassifier(maxBins=20, maxIter=10, maxDepth=5, stepSize=0.1, seed=SEED, **common)
        return gbt.setProbabilityCol(_PROB).setRawPredictionCol(_RAW)
    if name == "linear_svc":
        return LinearSVC(maxIter=10, regParam=0.1, rawPredictionCol=_RAW, **common)
    if name == "naive_bayes":
        return NaiveBayes(smoothing=8.0, modelType="multinomial", **common, **prob)
    if name == "mlp":
        if layers is None:
            if n_features is None:
                raise ValueError("mlp needs layers or a feature count")
            layers = [n_features, 32, 16, 2]
        return MultilayerPerceptronClassifier(
            layers=list(layers), blockSize=128, seed=SEED, maxIter=50, **common, **prob
        )
    raise ValueError(f"unknown model {name!r}")


def requires_non_negative(estimator) -> bool:
    """Multinomial naive Bayes rejects negative features; such rows cannot be scored."""
    return isinstance(estimator, NaiveBayes)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def prep_stage(
    features: Sequence,
    flags: Sequence = (),
    flag_mode: str = "lenient",
    missing: str = "drop",
    non_negative: bool = False,
) -> SQLTransformer:
    """The first stage of a detector, as SQL so that it saves with the model.

    ``flags`` are encoded into ``<flag>Index``; ``missing="zero"`` replaces
    null and NaN readings by 0.0 (so every row is scorable), otherwise a row
    is scorable only when all readings are present (and >= 0 when the model
    needs it).  The classifier later sees safe copies (``copies_stage``) that
    are never null or NaN.
    """
    flags = list(flags)
    raw = [f for f in features if f not in {g + FLAG_SUFFIX for g in flags}]
    select = ["*"]
    value = {}
    for g in flags:
        if flag_mode == "lenient":
            expr = f"CASE WHEN try_cast({_q(g)} AS BOOLEAN) THEN 1.0D ELSE 0.0D END"
        elif flag_mode == "exact":
            expr = f"CASE WHEN {_q(g)} = 'true' THEN 1.0D ELSE 0.0D END"
        else:
            raise ValueError(f"unknown flag encoding {flag_mode!r}")
        select.append(f"{expr} AS {_q(g + FLAG_SUFFIX)}")
        value[g + FLAG_SUFFIX] = expr
    for c in raw:
        x = f"CAST({_q(c)} AS DOUBLE)"
        value[c] = f"coalesce(nanvl({x}, 0.0D), 0.0D)" if missing == "zero" else x
    checks = []
    if missing != "zero":
        for c in raw:
            checks.append(f"{value[c]} IS NOT NULL AND NOT isnan({value[c]})")
    if non_negative:
        for c in raw:
            checks.append(f"{value[c]} >= 0.0D")
    ok = "coalesce(" + (" AND ".join(f"({c})" for c in checks) if checks else "TRUE") + ", FALSE)"
    select.append(f"{ok} AS {_OK}")
    return SQLTransformer(statement="SELECT " + ", ".join(select) + " FROM __THIS__")


def copies_stage(features: Sequence, flags: Sequence = (), missing: str = "drop") -> SQLTransformer:
    """Safe copies ``_x<i>`` of the features: the value for scorable rows, else 0.0.

    A separate stage from the scorable test, so the optimizer keeps the test
    as one shared column instead of repeating it inside every copy.
    """
    encoded = {g + FLAG_SUFFIX for g in flags}
    cols = []
    for i, f in enumerate(features):
        x = f"CAST({_q(f)} AS DOUBLE)"
        if f not in encoded and missing == "zero":
            x = f"coalesce(nanvl({x}, 0.0D), 0.0D)"
        cols.append(f"CASE WHEN {_OK} THEN {x} ELSE 0.0D END AS {_q(f'_x{i}')}")
    return SQLTransformer(statement="SELECT *, " + ", ".join(cols) + " FROM __THIS__")


def mask_stage(n_features: int, has_probability: bool) -> SQLTransformer:
    """The last stage: public prediction columns, null for rows that could not be scored.

    Models without class probabilities (the linear SVM) get no ``probability`` column.
    """
    drop = [_OK, _PRED, _RAW] + ([_PROB] if has_probability else []) + [f"_x{i}" for i in range(n_features)]
    cols = [f"CASE WHEN {_OK} THEN {_RAW} END AS rawPrediction"]
    if has_probability:
        cols.append(f"CASE WHEN {_OK} THEN {_PROB} END AS probability")
    cols.append(f"CASE WHEN {_OK} THEN {_PRED} END AS prediction")
    return SQLTransformer(statement=f"SELECT * EXCEPT ({', '.join(drop)}), {', '.join(cols)} FROM __THIS__")


def build_pipeline(
    estimator,
    features: Sequence,
    flags: Sequence = (),
    flag_mode: str = "lenient",
    missing: str = "drop",
) -> Pipeline:
    """The scoring unit for ``estimator`` over ordered ``features`` (see module docs)."""
    n = len(features)
    has_prob = estimator.hasParam("probabilityCol")
    return Pipeline(
        stages=[
            prep_stage(features, flags, flag_mode, missing, requires_non_negative(estimator)),
            copies_stage(features, flags, missing),
            VectorAssembler(inputCols=[f"_x{i}" for i in range(n)], outputCol="features", handleInvalid="error"),
            estimator,
            mask_stage(n, has_prob),
        ]
    )


def around_classifier(estimator, features: Sequence, flags: Sequence = (), flag_mode: str = "lenient", missing: str = "drop") -> tuple:
    """A scoring unit's stages before and after its classifier, as two pipeline models.

    Rows that pass the first one once can be used to fit any number of classifiers.
    """
    stages = build_pipeline(estimator, features, flags, flag_mode, missing).getStages()
    return PipelineModel(stages[:-2]), PipelineModel(stages[-1:])


def classifier_of(model: PipelineModel):
    """The fitted classifier inside a scoring unit (the stage before the final mask)."""
    return model.stages[-2]


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> None:
    """Save a scoring unit.  With ``overwrite`` an earlier model at ``path`` is replaced;
    without it, an existing ``path`` is an error."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def load_model(path: str) -> PipelineModel:
    """Load a saved scoring unit."""
    return PipelineModel.load(path)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Append ``features``, ``rawPrediction``, ``probability`` and ``prediction`` to every row."""
    return model.transform(df)


def vector_array(col: str) -> Column:
    """A vector column as ``array<double>``; null stays null."""
    return F.when(F.col(col).isNotNull(), vector_to_array(F.col(col)))


def attack_probability(col: str = "probability") -> Column:
    """Probability of class 1 from a probability vector, null when there is none."""
    return F.try_element_at(vector_array(col), F.lit(2))


def alert(probability: Column, threshold: float) -> Column:
    """1.0 when the attack probability exceeds ``threshold``, else 0.0: an alerting cut that trades
    false alarms for recall (null probability stays null)."""
    return F.when(probability.isNull(), F.lit(None).cast("double")).when(
        probability > F.lit(float(threshold)), F.lit(1.0)
    ).otherwise(F.lit(0.0))


def scored_view(df: DataFrame, key: str, label: str | None) -> DataFrame:
    """``key, label, probability (of class 1), prediction`` of scored rows.

    Models without a probability (the linear SVM) give a null probability.
    """
    if "probability" in df.columns:
        p = attack_probability("probability")
    else:
        p = F.lit(None).cast("double")
    cols = [F.col(key)]
    if label is not None:
        cols.append(F.col(label).cast("double").alias("label"))
    return df.select(*cols, p.alias("probability"), F.col("prediction"))


def naive_bayes_parameters(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row per (class, feature) of a fitted naive Bayes unit: ``class, feature, pi, theta``.

    The parameters are model-sized (classes x features), read from the fitted
    model, never from the data.
    """
    nb = classifier_of(model)
    pi = nb.pi.toArray().tolist()
    theta = nb.theta.toArray().tolist()
    rows = [
        (float(c), j, float(pi[c]), float(theta[c][j]))
        for c in range(len(pi))
        for j in range(len(theta[c]))
    ]
    schema = "class double, feature int, pi double, theta double"
    return spark.createDataFrame(rows, schema)


def scorable(features: Sequence, flags: Sequence = (), missing: str = "drop", non_negative: bool = False) -> Column:
    """The prep stage's scorable test as a column, for choosing training rows.

    Fitting only on rows the unit can score keeps substituted zeros out of
    the model.
    """
    encoded = {g + FLAG_SUFFIX for g in flags}
    raw = [f for f in features if f not in encoded]
    cond = F.lit(True)
    for c in raw:
        x = F.col(c).cast("double")
        if missing == "zero":
            x = F.coalesce(F.nanvl(x, F.lit(0.0)), F.lit(0.0))
        else:
            cond = cond & x.isNotNull() & ~F.isnan(x)
        if non_negative:
            cond = cond & (x >= F.lit(0.0))
    return F.coalesce(cond, F.lit(False))


def fit_unit(
    train: DataFrame,
    estimator,
    features: Sequence,
    flags: Sequence = (),
    flag_mode: str = "lenient",
    missing: str = "drop",
    pre_stages: Sequence = (),
) -> PipelineModel:
    """Fit a scoring unit on the rows of ``train`` that it can score."""
    pipe = build_pipeline(estimator, features, flags, flag_mode, missing)
    if pre_stages:
        pipe = Pipeline(stages=list(pre_stages) + list(pipe.getStages()))
    present = [f for f in features if f in train.columns or f[: -len(FLAG_SUFFIX)] in flags]
    rows = train.where(scorable(present, flags, missing, requires_non_negative(estimator)))
    return pipe.fit(rows)
