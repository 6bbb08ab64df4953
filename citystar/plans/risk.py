"""Overstay risk: a model learned from closed arrival records, applied to open ones.

A closed record has both an admitted-until date and a departure date; its label is whether the
traveller left after the admitted-until date. Open records (no departure yet) are scored with
the probability of that outcome. The model is a Spark ML logistic regression over one-hot
encoded traits of the record, trained with distributed gradient steps over all closed records.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citystar.operators import stored_copy

CATEGORIES = ["visa_type_level", "visa_category_level", "transportation_mode_level", "age_band", "admitted_days_band",
              "citizen_code"]

#: Columns of a fact that the model and the scores need.
NEEDED = ["record_id", "port_city_id", "visa_type", "visa_category", "transportation_mode", "record_year", "birth_year",
          "country_of_citizen_code", "arrival_date", "admission_date", "departure_date"]


def _band(days: Column, edges: list[int]) -> Column:
    expr = F.lit(f">{edges[-1]}")
    for edge in reversed(edges):
        expr = F.when(days <= edge, F.lit(f"<={edge}")).otherwise(expr)
    return F.when(days.isNull(), F.lit("none")).otherwise(expr)


def traits(facts: DataFrame) -> DataFrame:
    """Categorical traits of each fact row, as text (NULL becomes its own level)."""
    age = F.col("record_year") - F.col("birth_year")
    admitted = F.datediff(F.col("admission_date"), F.col("arrival_date"))
    return facts.withColumns({
        "age_band": F.coalesce((F.floor(age / 10) * 10).cast("string"), F.lit("none")),
        "admitted_days_band": _band(admitted, [0, 30, 90, 180, 365]),
        "citizen_code": F.coalesce(F.col("country_of_citizen_code").cast("string"), F.lit("none")),
        **{f"{c}_level": F.coalesce(F.col(c), F.lit("none")) for c in ("visa_type", "visa_category", "transportation_mode")},
    })


def closed_records(facts: DataFrame) -> DataFrame:
    closed = facts.where(F.col("admission_date").isNotNull() & F.col("departure_date").isNotNull())
    return traits(closed).withColumn(
        "label", (F.col("departure_date") > F.col("admission_date")).cast("double"))


def fit(closed: DataFrame, max_iter: int = 50, reg: float = 0.01) -> PipelineModel:
    indexer = StringIndexer(inputCols=CATEGORIES, outputCols=[f"{c}_ix" for c in CATEGORIES], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORIES], outputCols=[f"{c}_vec" for c in CATEGORIES],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORIES], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg)
    return Pipeline(stages=[indexer, encoder, assembler, model]).fit(closed)


def probability_of_overstay(model: PipelineModel, rows: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(rows)
    return scored.withColumn("overstay_risk", vector_to_array(F.col("probability"))[1])


def score_open_records(facts: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """Risk of overstaying for every stored record without a departure.

    Records without an admitted-until date can't overstay one; their risk is NULL.
    """
    if model is None:
        # Learning goes over the facts several times; without a copy, each time would decode and look up all records again.
        facts = stored_copy(facts.select(*NEEDED), "overstay-facts")
        model = fit(closed_records(facts))
    open_rows = traits(facts.where(F.col("departure_date").isNull()))
    return probability_of_overstay(model, open_rows).select(
        "record_id", "port_city_id", "visa_type", "arrival_date", "admission_date",
        F.when(F.col("admission_date").isNotNull(), F.col("overstay_risk")).alias("overstay_risk"))
