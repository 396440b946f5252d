"""What survey answers say about agents, and what texts say about survey answers."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, Normalizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root
from . import inputs
from .reports import normal_tag
from .search import words_of

PENALTY = 5.0
FOLDS = 5
WORD_SLOTS = 1024
LEAST_ANSWERS = 10


def fair_ratings_of(calls: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Each agent's mean rating, and the rating to expect of the agent over any mix of topics and hours.

    A rating is modelled as a base plus the effects of agent, topic and hour of the
    day, fitted by least squares with ``penalty`` times every squared effect, so agents with
    few calls stay near the base.  Calls that share all three are one row with a
    weight, and the penalty is a row for each effect that says it is zero.  A row
    with no agent, topic or hour leaves that effect out.

    Calls without a rating, agent or time are left out; null and blank topics are one topic.
    """
    values = {"agent": F.col("agent_id"), "tag": F.coalesce(normal_tag(), F.lit("")), "hour": F.hour("call_ts").cast("string")}
    factors = list(values)
    rated = calls.filter("ncr is not null and agent_id is not null and call_ts is not null").select(
        "ncr", *(F.concat(F.lit("="), v).alias(c) for c, v in values.items())  # the indexer takes no empty names
    )
    checkpoint_root(calls.sparkSession)
    cells = rated.groupBy(*factors).agg(F.count("ncr").cast("double").alias("weight"), F.sum("ncr").alias("total")).checkpoint()
    agents = cells.groupBy("agent").agg(F.sum("weight").cast("long").alias("calls"), (F.sum("total") / F.sum("weight")).alias("mean_ncr"))
    agent_id = F.expr("substring(agent, 2)").alias("agent_id")
    if cells.isEmpty():
        return agents.select(agent_id, "calls", "mean_ncr", F.lit(None).cast("double").alias("adjusted_ncr"))

    def zero(factor: str) -> DataFrame:
        others = [(F.col(c) if c == factor else F.lit(None).cast("string")).alias(c) for c in factors]
        return cells.select(factor).distinct().select(*others, F.lit(0.0).alias("base"), F.lit(0.0).alias("rating"), F.lit(penalty).alias("weight"))

    observed = cells.select(*factors, F.lit(1.0).alias("base"), (F.col("total") / F.col("weight")).alias("rating"), "weight")
    numbers, flags = ([f"{c}_{kind}" for c in factors] for kind in ("number", "flags"))
    model = Pipeline(stages=[
        StringIndexer(inputCols=factors, outputCols=numbers, handleInvalid="keep"),  # null is the last number, which has no flag
        OneHotEncoder(inputCols=numbers, outputCols=flags),
        VectorAssembler(inputCols=["base", *flags], outputCol="features"),
        LinearRegression(labelCol="rating", weightCol="weight", fitIntercept=False, standardization=False, tol=1e-12, maxIter=1000),
    ]).fit(reduce(DataFrame.unionByName, map(zero, factors), observed))
    alone = agents.withColumns({"tag": F.lit(None).cast("string"), "hour": F.lit(None).cast("string"), "base": F.lit(1.0)})
    return model.transform(alone).select(agent_id, "calls", "mean_ncr", F.col("prediction").alias("adjusted_ncr"))


def fair_agent_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rate agents with the effect of call topic and time of day taken out, to find who needs training."""
    return fair_ratings_of(inputs.current(spark, folder))


def expected_answers_of(calls: DataFrame, text: str = "summary", folds: int = FOLDS, slots: int = WORD_SLOTS) -> DataFrame:
    """The survey answer (``nps``, 1 to 10) that a call's words suggest.

    A linear model learns from the share of each word in the text; words are
    hashed to ``slots`` numbers, so the model's size is fixed.  Calls are split into
    ``folds`` by their id, and each fold's answers are expected by a model of the
    others, so a call's own answer never plays a part.  Null and empty texts get what a text
    without known words suggests.  With fewer than ten answers nothing is learned and all are null.
    """
    checkpoint_root(calls.sparkSession)
    words = calls.select("call_id", "nps", F.coalesce(words_of(F.col(text)), F.array().cast("array<string>")).alias("words"))
    counted = HashingTF(numFeatures=slots, inputCol="words", outputCol="counts").transform(words)
    rows = Normalizer(inputCol="counts", outputCol="features").transform(counted).select(
        "call_id", "nps", "features",
        F.when(F.col("nps").between(1, 10), F.col("nps").cast("double")).alias("answer"),
        F.pmod(F.xxhash64("call_id"), F.lit(folds)).alias("fold"),
    ).checkpoint()
    answers = {r["fold"]: r["n"] for r in rows.groupBy("fold").agg(F.count("answer").alias("n")).collect()}  # one row per fold
    total = sum(answers.values())
    if total < LEAST_ANSWERS:
        return rows.select("call_id", "nps", F.lit(None).cast("double").alias("expected_nps"))
    everyone = rows.agg(F.sum("answer")).first()[0]
    others = (F.lit(everyone) - F.coalesce("answer", F.lit(0.0))) / F.when(F.col("answer").isNotNull(), total - 1).otherwise(total)
    parts = []
    for fold, own in sorted(answers.items()):
        part = rows.filter(F.col("fold") == fold)
        if total - own < 2:  # (nearly) all answers are in this fold: the mean of the other calls
            parts.append(part.withColumn("prediction", others))
            continue
        learner = LinearRegression(labelCol="answer", regParam=1 / (total - own), standardization=False)
        parts.append(learner.fit(rows.filter((F.col("fold") != fold) & F.col("answer").isNotNull())).transform(part))
    expected = F.round(F.least(F.greatest("prediction", F.lit(1.0)), F.lit(10.0)), 4)
    return reduce(DataFrame.unionByName, parts).select("call_id", "nps", expected.alias("expected_nps"))


def expected_survey_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Expect each member's answer from the call's summary, to fill in those who did not
    answer and to expose answers that hide distress."""
    return expected_answers_of(inputs.current(spark, folder))
