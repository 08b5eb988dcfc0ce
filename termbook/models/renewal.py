"""Models of renewal probability and its sensitivity to price rises."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    FeatureHasher,
    Interaction,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from termbook.functions.money import MONEY_TYPE
from termbook.operators.joins import join_group_summary
from termbook.plans.accounts import with_sector
from termbook.plans.book import HAS_VALID_TERM, valued_agreements, booked_agreements
from termbook.plans.renewals import with_outcome
from termbook.renewals.quotes import build_renewal_bridge
from termbook.settings import OPENING_2025, Settings
from termbook.sources.tables import Source, Tables, open_tables
from termbook.workspace import materialize, scratch_folder, sized_for

# Features available while an agreement is live. Its status, its quotes and later agreements are
# excluded to avoid target leakage. Missing values contribute nothing.
FEATURES = {
    "f_sector": "lower(trim(subclass))",
    "f_size": "secondary_subclass",
    "f_term_type": "term_type",
    "f_multi_term": "multi_term_flag",
    "f_follows_on": "string(follows_on)",
    "f_has_aar": "string(aar_pct IS NOT NULL)",
    "f_aar": "asinh(aar_pct / 10D)",
    "f_aar_squared": "pow(asinh(aar_pct / 10D), 2)",
    "f_seats": "ln(1 + greatest(seats, 0))",
    "f_term": "ln(1 + greatest(term_months, 0))",
    "f_lines": "ln(1 + line_count)",
    "f_value": "ln(1 + greatest(annualized_usd, 0)) / 10",
}

# Pseudo-count of average outcomes used to smooth an account's renewal history.
_PRIOR_STRENGTH = 5

# Price sensitivity may vary across these features.
_SEGMENT_FEATURES = ["f_sector", "f_size"]

# Transform applied to price rises: nearly linear for typical values, saturating for outliers.
_DAMPED_RISE_SQL = "atan({rise})"
_RISE_STEP = 0.005


def build_renewal_examples(tables: Tables, settings: Settings) -> DataFrame:
    """Return each booked agreement with its features and, if it has ended, a ``renewed`` label."""
    predecessors = booked_agreements(tables, settings).where(
        f"account_id IS NOT NULL AND {HAS_VALID_TERM}"
    )
    follow_on_starts = predecessors.selectExpr(
        "account_id", "end_date + 1 AS start_date", "true AS follows_on"
    )
    seats = (
        tables["order_item"]
        .groupBy("order_id")
        .agg(F.max("quantity").alias("seats"))
        .dropna()
    )
    agreements = with_sector(
        with_outcome(valued_agreements(tables, settings), tables, settings), tables
    )
    agreements = join_group_summary(agreements, seats, "order_id")
    return join_group_summary(
        agreements, follow_on_starts.distinct(), ["account_id", "start_date"]
    ).selectExpr(
        "agreement_id",
        "account_id",
        "live",
        "end_date",
        "annualized_usd",
        f"IF(end_date < DATE '{settings.run_date}', outcome = 'renewed', NULL) AS renewed",
        *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
    )


def fit_renewal_model(examples: DataFrame, path: str | None) -> PipelineModel:
    """Fit a logistic regression of ``renewed``, save it to a new ``path`` and reload it.

    The features are hashed, so the model has a fixed size and accepts unseen categories. If the
    examples have a ``rise``, it gets a main effect and interactions with sector and size. One
    featureless example of each class acts as a prior, which keeps the fit defined on empty input.
    """
    spark = examples.sparkSession
    path = path or f"{scratch_folder(spark, 'model')}/renewal"
    prior = spark.range(0, 2, numPartitions=1).selectExpr(
        "double(id) AS label",
        "0D AS rise",
        *(f"'' AS {name}" for name in _SEGMENT_FEATURES),
    )
    feature_cols = [name for name in examples.columns if name.startswith("f_")]
    stages = [
        FeatureHasher(inputCols=feature_cols, outputCol="traits", numFeatures=4096)
    ]
    if "rise" in examples.columns:
        index_cols = [f"index_of_{name}" for name in _SEGMENT_FEATURES]
        interaction_cols = [f"rise_by_{name}" for name in _SEGMENT_FEATURES]
        stages.append(
            StringIndexer(
                inputCols=_SEGMENT_FEATURES, outputCols=index_cols, handleInvalid="keep"
            )
        )
        for index_col, interaction_col in zip(index_cols, interaction_cols):
            stages.append(
                Interaction(inputCols=["rise", index_col], outputCol=interaction_col)
            )
        stages.append(
            VectorAssembler(
                inputCols=["rise", *interaction_cols, "traits"], outputCol="terms"
            )
        )
    regression = LogisticRegression(
        featuresCol=stages[-1].getOutputCol(), regParam=0.003, tol=1e-4
    )
    labelled = examples.withColumn("label", col("renewed").cast("double"))
    pipeline = Pipeline(stages=[*stages, regression])
    pipeline.fit(labelled.unionByName(prior, allowMissingColumns=True)).save(path)
    return PipelineModel.load(path)


def renewal_likelihood(
    spark: SparkSession,
    source: Source,
    settings: Settings = OPENING_2025,
    model_path: str | None = None,
) -> DataFrame:
    """Predict renewal probability for agreements ending no earlier than a year before the run date.

    The model is trained on agreements that ended before that cutoff, so the past year's rows, which
    include their actual outcome, serve as a holdout set. It is saved to ``model_path``, which must
    not exist yet, and the saved copy is used for scoring.
    """
    examples = materialize(build_renewal_examples(open_tables(spark, source), settings))
    cutoff = f"add_months(DATE '{settings.run_date}', -12)"
    examples = materialize(_with_renewal_history(examples, cutoff))
    model = fit_renewal_model(examples.where(f"end_date < {cutoff}"), model_path)
    scored = model.transform(examples.where(f"end_date >= {cutoff}"))
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return scored.select("agreement_id", "end_date", "renewed", probability)


def renewal_price_advice(
    spark: SparkSession,
    source: Source,
    settings: Settings = OPENING_2025,
    model_path: str | None = None,
    rise_range: tuple[float, float] = (0.0, 0.3),
    use_price_test: bool = True,
) -> DataFrame:
    """Find the price rise in ``rise_range`` that maximizes each live agreement's expected revenue.

    The effect of a rise is estimated from the source's randomized price test. If the test has no
    outcomes, or ``use_price_test`` is false, all past quotes are used instead. Those rises were
    chosen by sales, so the resulting advice is only a starting point for an experiment;
    ``evidence`` records which data was used. ``quoted_rise`` is measured like for like: on the seat
    price of the products retained in the quote, annualized over the expiring term.
    """
    tables = open_tables(spark, source)
    with sized_for(spark, tables["order_item"].count() + tables["quote_item"].count()):
        examples = materialize(build_price_examples(tables, settings, use_price_test))
    model, evidence = fit_price_model(examples, model_path)
    scored = with_price_response(examples.where("live AND annualized_usd > 0"), model)

    def probability_sql(rise: str) -> str:
        return (
            f"1 / (1 + exp(-log_odds - slope * {_DAMPED_RISE_SQL.format(rise=rise)}))"
        )

    min_step, max_step = (round(rise / _RISE_STEP) for rise in rise_range)
    rise_grid = (
        f"transform(sequence({min_step}, {max_step}), n -> double(n * {_RISE_STEP}))"
    )
    best = f"array_max(transform({rise_grid}, r -> struct((1 + r) * {probability_sql('r')} AS yield, r)))"
    return scored.withColumn("best", F.expr(best)).selectExpr(
        "agreement_id",
        "account_id",
        "end_date",
        "annualized_usd",
        "quoted_rise",
        "best.r AS advised_rise",
        f"{probability_sql('best.r')} AS renewal_probability",
        f"CAST(annualized_usd * best.yield AS {MONEY_TYPE}) AS expected_usd",
        f"CAST(annualized_usd * {probability_sql('0')} AS {MONEY_TYPE}) AS expected_usd_without_rise",
        f"'{evidence}' AS evidence",
    )


def build_price_examples(
    tables: Tables, settings: Settings, use_price_test: bool = True
) -> DataFrame:
    """Extend :func:`build_renewal_examples` with fractional ``quoted_rise`` and ``tested_rise``."""
    quoted_rises = _compute_quoted_rises(tables, settings)
    examples = build_renewal_examples(tables, settings).join(
        quoted_rises, "agreement_id", "left"
    )
    if not use_price_test:
        return examples.selectExpr("*", "double(NULL) AS tested_rise")
    tested_rises = tables["price_test"].selectExpr(
        "agreement_id", "rise_pct / 100D AS tested_rise"
    )
    return examples.join(tested_rises, "agreement_id", "left")


def fit_price_model(
    examples: DataFrame, path: str | None = None
) -> tuple[PipelineModel, str]:
    """Fit a renewal model with a price rise effect and return it with its evidence source."""
    train_df = examples.where("renewed IS NOT NULL")
    rise_col = "tested_rise"
    evidence = "price_test"
    if train_df.where("tested_rise IS NOT NULL").isEmpty():
        # Quoted rises track the agreement's annual percentage, which would mask their effect.
        train_df = train_df.drop("f_aar", "f_has_aar")
        rise_col = "quoted_rise"
        evidence = "quotes"
    with_rise = train_df.where(f"{rise_col} IS NOT NULL").withColumn(
        "rise", F.expr(_DAMPED_RISE_SQL.format(rise=rise_col))
    )
    return fit_renewal_model(with_rise, path), evidence


def with_price_response(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the renewal ``log_odds`` at zero rise, and their ``slope`` per unit of damped rise."""

    def with_log_odds(df: DataFrame, rise: float, output_col: str) -> DataFrame:
        log_odds = vector_to_array(col("rawPrediction"))[1].alias(output_col)
        return model.transform(df.withColumn("rise", lit(rise))).select(
            *df.columns, log_odds
        )

    scored = with_log_odds(with_log_odds(examples, 0.0, "log_odds"), 1.0, "slope")
    return scored.withColumn("slope", F.expr("slope - log_odds"))


def _with_renewal_history(examples: DataFrame, cutoff: str) -> DataFrame:
    """Add the account's smoothed leave-one-out renewal rate minus the mean, before ``cutoff``."""
    outcome = F.expr(f"IF(end_date < {cutoff}, double(renewed), NULL)")
    residuals = examples.withColumn(
        "surprise", outcome - examples.select(avg(outcome)).scalar()
    )
    per_account = residuals.where("account_id IS NOT NULL").groupBy("account_id")
    account_stats = per_account.agg(
        F.expr("sum(surprise) AS surprises"), F.expr("count(surprise) AS ended")
    )
    smoothed_count = f"ended - int(surprise IS NOT NULL) + {_PRIOR_STRENGTH}"
    return join_group_summary(residuals, account_stats, "account_id").selectExpr(
        *examples.columns,
        f"(surprises - coalesce(surprise, 0)) / ({smoothed_count}) AS f_track_record",
    )


def _compute_quoted_rises(tables: Tables, settings: Settings) -> DataFrame:
    agreements = booked_agreements(tables, settings).where("term_months > 0")
    retained_products = build_renewal_bridge(agreements, tables, settings).where(
        "renewal_usd > greatest(price_usd, 0)"
    )
    ratios = retained_products.where("price_usd IS NOT NULL").groupBy("agreement_id")
    ratios = ratios.agg(
        F.expr("double(sum(renewal_usd)) / sum(renewal_usd - price_usd) AS ratio")
    )
    return agreements.join(ratios, "agreement_id").selectExpr(
        "agreement_id",
        "pow(ratio, 12 / greatest(double(term_months), 12)) - 1 AS quoted_rise",
    )
