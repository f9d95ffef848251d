"""Gradient-boosted regression trees as Spark MLlib models.

The workflows use two presets of a boosted-tree regressor with squared error
and histogram split search.  Both map onto the parameters of MLlib's ``GBTRegressor``:

========================  ===============================================
preset parameter          MLlib parameter
========================  ===============================================
rounds                    ``maxIter``
max_depth                 ``maxDepth``
learning_rate             ``stepSize = learning_rate / 2``: MLlib fits each
                          later tree to the negative gradient of the squared
                          loss, which is twice the residual
subsample                 ``subsamplingRate``
min_child_weight          ``minInstancesPerNode = max(1, ceil(w))``: every row
                          weighs 1 under squared error
histogram splits          ``maxBins = 256``
seed                      ``seed``
========================  ===============================================

MLlib's own fit runs a Spark job for every level of every tree, thousands for one
model.  :func:`fit` grows the same kind of trees in a single job, see
:mod:`icebed.operators.tree_growing`, and hands them over as MLlib's model, which
scores, evaluates and stores them.  The same rows give the same model whatever
order they arrive in and however they are spread.  Where the checkpoint folder is not
a mounted one, or executors come and go, MLlib's own fit is used.
"""

from __future__ import annotations

import json
import math
import time
import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from icebed import columns as C
from icebed.functions import is_finite, is_missing
from icebed.operators.sampling import partition_rows
from icebed.operators.tree_growing import bin_edges, boosted_trees
from icebed.workspace import checkpoint_root, list_files, mounted_path, read_text_file, remove_tree, write_text_file

FEATURES = "features"
ENCODED = "__enc_"
DRAW = "__draw"
# About so many rows decide where features are cut into bins, as in MLlib.
EDGE_ROWS = 1 << 16
# Rows that a task of a fit gets at least, and those it gets before more than a dozen tasks share a fit.
TASK_ROWS, FULL_TASK_ROWS = 250_000, 5_000_000
# Largest finite double: stands in for +/- Infinity inside feature vectors.
MAX_DOUBLE = "1.7976931348623157E308D"


def encode_features(features, keep_invalid: bool) -> SQLTransformer:
    """Order-preserving encoding of values MLlib's trees refuse.

    Trees compare features against thresholds only, so +Infinity and -Infinity
    behave exactly like the largest and smallest finite doubles, which replace
    them.  With ``keep_invalid`` each feature becomes two columns, in which a null
    or NaN is the smallest and the largest double: by choosing the column, every
    split learns the side that its missing values belong on.  Otherwise a missing
    value reaches the assembler, which stops the fit.
    """
    cases = []
    for side in ("-", "") if keep_invalid else (None,):
        for c in features:
            x = f"`{c}`"
            miss = f"WHEN {x} IS NULL OR isnan({x}) THEN {side}{MAX_DOUBLE} " if keep_invalid else ""
            cases.append(
                f"CASE {miss}WHEN {x} = CAST('Infinity' AS DOUBLE) THEN {MAX_DOUBLE} "
                f"WHEN {x} = CAST('-Infinity' AS DOUBLE) THEN -{MAX_DOUBLE} ELSE {x} END AS `{ENCODED}{len(cases)}`"
            )
    return SQLTransformer(statement=f"SELECT *, {', '.join(cases)} FROM __THIS__")


@dataclass(frozen=True)
class Preset:
    rounds: int
    max_depth: int
    learning_rate: float
    subsample: float = 1.0
    min_child_weight: float = 1.0
    seed: int = 42
    max_bins: int = 256


# 100 rounds of depth at most 6 at learning rate 0.1, every row in every round.
SHALLOW = Preset(rounds=100, max_depth=6, learning_rate=0.1)
# 350 rounds of depth at most 7 at learning rate 0.25 on a random 80% of rows
# per round, minimum child weight 0.25, seed 42.
DEEP = Preset(rounds=350, max_depth=7, learning_rate=0.25, subsample=0.8, min_child_weight=0.25, seed=42)


def estimator(preset: Preset, label: str = C.LABEL) -> GBTRegressor:
    return GBTRegressor(
        featuresCol=FEATURES,
        labelCol=label,
        predictionCol="prediction",
        lossType="squared",
        maxIter=preset.rounds,
        maxDepth=preset.max_depth,
        stepSize=preset.learning_rate / 2,
        subsamplingRate=preset.subsample,
        minInstancesPerNode=max(1, math.ceil(preset.min_child_weight)),
        maxBins=preset.max_bins,
        seed=preset.seed,
    )


@dataclass
class FittedModel:
    model: PipelineModel
    features: tuple[str, ...]
    n_train: int
    fit_seconds: float

    @property
    def trees(self) -> GBTRegressionModel:
        return self.model.stages[-1]

    def _helpers(self) -> list[str]:
        return [FEATURES, *self.model.stages[1].getInputCols()]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``; helper columns are dropped again."""
        return self.model.transform(df).drop(*self._helpers())

    def errors_by_round(self, df: DataFrame, label: str = C.LABEL) -> list[float]:
        """Mean squared error over ``df`` of the model made of the first t trees,
        for t = 1 .. rounds, in one distributed pass."""
        assembled = df.select(*self.features, F.col(label).alias("label"))
        for stage in self.model.stages[:-1]:
            assembled = stage.transform(assembled)
        return list(self.trees.evaluateEachIteration(assembled, "squared"))

    def save(self, path: str) -> None:
        """Write the model to a folder, replacing an earlier one; :func:`load` reads it in any session."""
        self.model.write().overwrite().save(f"{path}/pipeline")
        about = {"features": self.features, "n_train": self.n_train, "fit_seconds": self.fit_seconds}
        write_text_file(SparkSession.active(), f"{path}/about.json", json.dumps(about))


def is_saved(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a whole model; its description is written last."""
    return "about.json" in list_files(spark, path)


def load(spark: SparkSession, path: str) -> FittedModel:
    """A model written by :meth:`FittedModel.save`."""
    about = json.loads(read_text_file(spark, f"{path}/about.json"))
    return FittedModel(PipelineModel.load(f"{path}/pipeline"), tuple(about["features"]), about["n_train"], about["fit_seconds"])


def feature_gains(spark: SparkSession, path: str) -> DataFrame:
    """(feature, gain): each feature's share of the gain of all splits of the model saved in ``path``.

    A split's gain is the drop in summed squared error over the rows that its tree was
    fitted to.  The tree nodes are read from the saved model as a table, so nothing is
    walked on the driver.  Every feature has a row; all are 0 when no tree splits."""
    about = json.loads(read_text_file(spark, f"{path}/about.json"))
    nodes = spark.read.parquet(f"{path}/pipeline/stages/2_*/data").select("nodeData.*").where("leftChild >= 0")
    width = len(about["features"])
    # A model that keeps missing values holds two columns for each feature, one block after the other.
    gains = nodes.groupBy((F.col("split.featureIndex") % width).alias("pos")).agg(
        F.sum(F.col("gain") * F.element_at("impurityStats", 1)).alias("gain"))
    names = spark.createDataFrame(list(enumerate(about["features"])), "pos int, feature string")
    total = F.sum("gain").over(Window.partitionBy())
    return (names.join(gains, "pos", "left").withColumn("gain", F.coalesce("gain", F.lit(0.0)))
            .select("feature", F.when(total > 0, F.col("gain") / total).otherwise(F.lit(0.0)).alias("gain")))


def task_slots(spark: SparkSession) -> int:
    """How many tasks the cluster can run at the same time."""
    sc = spark.sparkContext._jsc.sc()
    return max(1, sc.maxNumConcurrentTasks(sc.resourceProfileManager().defaultResourceProfile()))


def as_model(nodes: DataFrame, preset: Preset, label: str, width: int) -> GBTRegressionModel:
    """MLlib's model of fitted trees, which are written in its storage format and loaded.

    Sums of squared targets are not kept, so the impurity of a node is NaN; its gain is known."""
    spark, trees = nodes.sparkSession, estimator(preset, label)
    path = f"{checkpoint_root(spark)}/icebed/fitted_trees/{uuid.uuid4().hex}"

    def about(kind: str, uid: str, **more) -> str:
        own = [p for p in trees.params if kind.startswith("GBT") or p.name not in ("maxIter", "stepSize", "lossType", "subsamplingRate", "validationTol", "featureSubsetStrategy")]
        values = {p.name: trees.getOrDefault(p) for p in own if trees.isSet(p)}
        defaults = {p.name: trees.getOrDefault(p) for p in own if trees.hasDefault(p) and not trees.isSet(p)}
        return json.dumps({"class": f"org.apache.spark.ml.regression.{kind}", "timestamp": int(time.time() * 1000), "sparkVersion": spark.version,
                           "uid": uid, "paramMap": values, "defaultParamMap": defaults, **more})

    split = F.struct(F.col("feature").cast("int").alias("featureIndex"),
                     F.when(F.col("left") >= 0, F.array("threshold")).otherwise(F.array().cast("array<double>")).alias("leftCategoriesOrThreshold"),
                     F.lit(-1).alias("numCategories"))
    node = F.struct(F.col("id").cast("int").alias("id"), (F.col("total") / F.col("rows")).alias("prediction"), F.lit(math.nan).alias("impurity"),
                    F.array(F.col("rows").cast("double"), "total", F.lit(math.nan)).alias("impurityStats"), F.col("rows").alias("rawCount"),
                    F.when(F.col("left") >= 0, F.col("gain") / F.col("rows")).otherwise(-1.0).alias("gain"),
                    F.col("left").cast("int").alias("leftChild"), F.col("right").cast("int").alias("rightChild"), split.alias("split"))
    nodes.select(F.col("tree").cast("int").alias("treeID"), node.alias("nodeData")).write.parquet(f"{path}/data")
    weights = [1.0] + [preset.learning_rate / 2] * (preset.rounds - 1)
    spark.createDataFrame([(k, about("DecisionTreeRegressionModel", f"dtr_{k}", numFeatures=width), w) for k, w in enumerate(weights)],
                          "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
    write_text_file(spark, f"{path}/metadata/part-00000", about("GBTRegressionModel", trees.uid, numFeatures=width, numTrees=preset.rounds) + "\n")
    return GBTRegressionModel.load(path)


def fit(train: DataFrame, features, preset: Preset, label: str = C.LABEL, n_rows: int | None = None,
        keep_invalid: bool = False) -> FittedModel:
    """Fit assembler + boosted trees on ``train`` (row_id, features, label).

    Infinite features are encoded by :func:`encode_features`.  By default a
    missing feature stops the fit; ``keep_invalid`` encodes it too.
    """
    features, spark = tuple(features), train.sparkSession
    if n_rows is None:
        n_rows = train.count()
    if n_rows == 0:
        raise ValueError("cannot fit a model on an empty training set")
    columns = [f"{ENCODED}{i}" for i in range(len(features) * (2 if keep_invalid else 1))]
    prep = [
        encode_features(features, keep_invalid),
        VectorAssembler(inputCols=columns, outputCol=FEATURES, handleInvalid="error"),
    ]
    known = [F.when(is_missing(c), F.raise_error(F.lit("cannot fit a model: a feature is missing"))).otherwise(F.col(c)).cast("double").alias(c) for c in columns]
    target = F.when(is_finite(label), F.col(label)).otherwise(F.raise_error(F.lit("cannot fit a model: a label is not finite"))).cast("double")
    rows = prep[0].transform(train.select(C.ROW_ID, *features, label)).select(*known, target.alias(label), F.xxhash64(C.ROW_ID, *columns).alias(DRAW))
    share = math.ceil(n_rows / task_slots(spark))
    laid = partition_rows(rows, n_rows, max(FULL_TASK_ROWS, share), DRAW, max(TASK_ROWS, share))
    # A reliable checkpoint in the shared folder: the rows are read more than once, and a lost
    # executor's share can be read again instead of being recomputed.
    root = checkpoint_root(spark)
    laid = laid.checkpoint()
    t0 = time.perf_counter()
    mount = mounted_path(spark, root)
    if mount is None or spark.conf.get("spark.dynamicAllocation.enabled", "false") == "true":
        trees = estimator(preset, label).fit(prep[1].transform(laid).select(FEATURES, label))
    else:
        drawn = laid.where(F.pmod(DRAW, F.lit(1 << 20)) < math.ceil(EDGE_ROWS / n_rows * (1 << 20))).select(columns).toArrow()
        edges = [bin_edges(c.to_numpy(), preset.max_bins) for c in drawn.columns]
        shared = f"icebed/shared_sums/{uuid.uuid4().hex}"
        nodes = boosted_trees(laid, edges, n_rows, laid.agg(F.max(F.abs(label))).first()[0], f"{mount}/{shared}", rounds=preset.rounds,
                              depth=preset.max_depth, step=preset.learning_rate / 2, subsample=preset.subsample,
                              least=max(1, math.ceil(preset.min_child_weight)), seed=preset.seed)
        trees = as_model(nodes, preset, label, len(columns))
        remove_tree(spark, f"{root}/{shared}")
    seconds = time.perf_counter() - t0
    return FittedModel(PipelineModel(stages=prep + [trees]), features, n_rows, seconds)


def concurrently(tasks: dict, max_workers: int = 4) -> dict:
    """Run independent fits (or any Spark actions) from several driver threads.

    Each tree level of an MLlib fit is a small job, so one fit leaves most
    executor slots idle between levels; independent fits submitted from
    separate threads fill them, as ``CrossValidator(parallelism=...)`` does.
    ``tasks`` maps a key to a function without arguments; the results come back
    under the same keys.  The first failure is raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    if len(tasks) <= 1 or max_workers <= 1:
        return {k: f() for k, f in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {k: pool.submit(f) for k, f in tasks.items()}
        return {k: fut.result() for k, fut in futures.items()}
