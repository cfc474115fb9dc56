"""Forecasting jobs: splits, naive-forecast evaluation, write-back, lag refresh, wide tables,
model fits, walk-forward backtests, horizon forecasts and parameter search."""

from __future__ import annotations

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.jobs import common
from panelcast.functions.columns import state_region
from panelcast.jobs.features import encoded_registry_stage, model_table_before, model_table_stage, scoring_table_stage
from panelcast.jobs.sql_views import CLEAN_REGISTRY_CTE, REGION_SQL, REPAIRED_CTE
from panelcast.operators.encoding import ENCODED_COLUMNS, RegistryEncoder
from panelcast.operators.evaluation import (align_actuals, fold_metrics as monthly_errors, forecasts_wide, in_month,
                                            mean_fold_metrics as mean_errors, month_column, naive_forecast, write_back)
from panelcast.operators.profiling import volume_by_group
from panelcast.operators.registry import clean_registry
from panelcast.operators.timeseries import lag_columns
from panelcast.plans.cleaning import audit_estimates
from panelcast.plans.features import backtest_folds
from panelcast.plans.forecasting import month_ends, refresh_month, run_month_loop, scoring_errors
from panelcast.plans.importance import permutation_importance
from panelcast.plans.learners import (LEARNERS, MLModel, TreeLearner, assemble, feature_columns, in_fixed_order, last_value_plus,
                                      learner_from_candidate, load_model)
from panelcast.session import checkpointed
from panelcast.sources.feed import active_merchants, volume_panel
from panelcast.sources.tables import read_table, table_exists, write_and_reload, write_table

BACKTEST_MONTHS = month_ends("2020-03-31", 5)
HORIZON_MONTHS = month_ends("2020-08-31", 5)
DEFAULT_CANDIDATE = {"learner": "random_forest", "num_trees": 100, "max_depth": 10, "learning_rate": None,
                     "min_rows_per_leaf": None, "random_state": 1}


# Model-table rows (repaired panel rows of merchants with a clean registry row) with the lags
# taken on the whole repaired panel.
_LAGS = ", ".join(f"LAG(volume, {k}) OVER w AS lag_{k}" for k in range(1, 14))
MODEL_ROWS_CTE = REPAIRED_CTE + "," + CLEAN_REGISTRY_CTE + """,
lagged AS (SELECT merchant_id, period, volume, """ + _LAGS + """ FROM repaired
           WINDOW w AS (PARTITION BY merchant_id ORDER BY period)),
model AS (SELECT * FROM lagged WHERE merchant_id IN (SELECT merchant_id FROM clean))"""


def _model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_table_stage(spark, data_dir)


def split_at_month(spark: SparkSession, data_dir: str, month: str = "2020-03-01") -> DataFrame:
    """Model-table rows before the month ('train') and of the month ('score')."""
    t = _model_table(spark, data_dir)
    start = F.trunc(F.lit(month).cast("date"), "month")
    label = F.when(F.col("period") < start, F.lit("train")).when(in_month(F.col("period"), month), F.lit("score"))
    return t.select("merchant_id", "period", "volume", label.alias("split")).where(F.col("split").isNotNull())


SPLIT_AT_MONTH_SQL = "WITH " + MODEL_ROWS_CTE + """
SELECT merchant_id, period, volume, CASE WHEN period < DATE '2020-03-01' THEN 'train' ELSE 'score' END AS split
FROM model WHERE period < DATE '2020-04-01'"""


def align_forecasts_actuals(spark: SparkSession, data_dir: str, month: str = "2020-07-31") -> DataFrame:
    """Naive forecasts of the month paired with the repaired actual volumes by merchant."""
    t = _model_table(spark, data_dir).where(in_month(F.col("period"), month))
    f = t.select("merchant_id", "period", naive_forecast().alias("forecast"))
    actual = common.repaired(spark, data_dir).where(in_month(F.col("period"), month))
    return align_actuals(f, actual)


ALIGN_FORECASTS_ACTUALS_SQL = "WITH " + MODEL_ROWS_CTE + """
SELECT m.merchant_id, m.period, COALESCE(m.lag_1, 0) AS forecast, r.volume AS actual, COALESCE(m.lag_1, 0) - r.volume AS error
FROM model m JOIN repaired r ON m.merchant_id = r.merchant_id AND m.period = r.period
WHERE m.period = DATE '2020-07-31'"""


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per backtest month: rows, MSE and MAE of the naive last-value forecast."""
    t = _model_table(spark, data_dir)
    months = F.lit(False)
    for m in BACKTEST_MONTHS:
        months = months | in_month(F.col("period"), m)
    errs = t.where(months).select("period", (naive_forecast() - F.col("volume")).alias("error"))
    return monthly_errors(errs)


FOLD_METRICS_SQL = "WITH " + MODEL_ROWS_CTE + """
SELECT period, COUNT(*) AS n, AVG(POW(COALESCE(lag_1, 0) - volume, 2)) AS mse, AVG(ABS(COALESCE(lag_1, 0) - volume)) AS mae
FROM model WHERE period BETWEEN DATE '2020-03-01' AND DATE '2020-07-31' GROUP BY period"""


def mean_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean over the backtest months of the naive forecast's MAE and MSE."""
    return mean_errors(fold_metrics(spark, data_dir))


MEAN_FOLD_METRICS_SQL = "WITH " + MODEL_ROWS_CTE + """,
f AS (SELECT period, AVG(POW(COALESCE(lag_1, 0) - volume, 2)) AS mse, AVG(ABS(COALESCE(lag_1, 0) - volume)) AS mae
      FROM model WHERE period BETWEEN DATE '2020-03-01' AND DATE '2020-07-31' GROUP BY period)
SELECT COUNT(*) AS n_months, AVG(mae) AS mean_mae, AVG(mse) AS mean_mse FROM f"""


def write_back_forecasts(spark: SparkSession, data_dir: str, month: str = "2020-07-31") -> DataFrame:
    """The model table's volumes with the month's values replaced by naive forecasts."""
    t = _model_table(spark, data_dir)
    f = t.where(in_month(F.col("period"), month)).select("merchant_id", "period", naive_forecast().alias("forecast"))
    return write_back(t.select("merchant_id", "period", "volume"), f, month)


WRITE_BACK_FORECASTS_SQL = "WITH " + MODEL_ROWS_CTE + """
SELECT merchant_id, period, CASE WHEN period = DATE '2020-07-31' THEN COALESCE(lag_1, 0) ELSE volume END AS volume,
       CASE WHEN period = DATE '2020-07-31' THEN 1 ELSE 0 END AS replaced
FROM model"""


def refresh_month_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """July 2020 lags recomputed after June 2020 volumes are replaced by naive forecasts."""
    t = _model_table(spark, data_dir)
    june, july = "2020-06-30", "2020-07-31"
    f = t.where(in_month(F.col("period"), june)).select("merchant_id", "period", naive_forecast().alias("forecast"))
    updated = write_back(t, f, june).drop("replaced")
    history = updated.where(F.col("period") < F.lit("2020-07-01").cast("date"))
    horizon = updated.where(F.col("period") >= F.lit("2020-07-01").cast("date"))
    out = refresh_month(history, horizon, july)
    return out.where(in_month(F.col("period"), july)).select("merchant_id", "period", *lag_columns())


REFRESH_MONTH_LAGS_SQL = "WITH " + MODEL_ROWS_CTE + """,
upd AS (SELECT merchant_id, period, CASE WHEN period = DATE '2020-06-30' THEN COALESCE(lag_1, 0) ELSE volume END AS v FROM model),
fresh AS (SELECT merchant_id, period, """ + ", ".join(f"LAG(v, {k}) OVER w AS l{k}" for k in range(1, 14)) + """
          FROM upd WINDOW w AS (PARTITION BY merchant_id ORDER BY period))
SELECT merchant_id, period, """ + ", ".join(f"l{k} AS lag_{k}" for k in range(1, 13)) + ", " + ", ".join(
    f"l{k} - l{k + 1} AS diff_{k}" for k in range(1, 13)) + """
FROM fresh WHERE period = DATE '2020-07-31'"""


def _state_root(spark: SparkSession, job: str, data_dir: str, settings: dict) -> str:
    digest = hashlib.sha1(json.dumps(settings, sort_keys=True, default=str).encode()).hexdigest()[:12]
    return f"{common.output_root(spark, job, data_dir)}/run-{digest}"


def formula_forecast_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast = lag_1 + 1 through August-December 2020 under both feedback modes."""
    table = scoring_table_stage(spark, data_dir)
    out = None
    for mode in ("recursive", "training_only"):
        root = _state_root(spark, "formula_forecast_feedback", data_dir, {"mode": mode, "months": HORIZON_MONTHS})
        res = run_month_loop(table, HORIZON_MONTHS, last_value_plus(1.0), mode, root)
        part = res.predictions.select("merchant_id", "period", F.lit(mode).alias("mode"), "forecast")
        out = part if out is None else out.unionByName(part)
    return out


# Each merchant's last history volume (a zero reads as no value, i.e. 0) drives both modes.
_LAST_VOLUME_CTE = REPAIRED_CTE + "," + CLEAN_REGISTRY_CTE + """,
last_volume AS (
    SELECT merchant_id, COALESCE(MAX_BY(volume, period), 0) AS last_v FROM repaired
    WHERE merchant_id IN (SELECT merchant_id FROM clean) GROUP BY merchant_id
),
horizon(k, period) AS (VALUES (1, DATE '2020-08-31'), (2, DATE '2020-09-30'), (3, DATE '2020-10-31'),
                              (4, DATE '2020-11-30'), (5, DATE '2020-12-31'))"""

FORMULA_FORECAST_FEEDBACK_SQL = "WITH " + _LAST_VOLUME_CTE + """
SELECT merchant_id, period, 'recursive' AS mode, last_v + k AS forecast FROM last_volume, horizon
UNION ALL
SELECT merchant_id, period, 'training_only', CASE WHEN k = 1 THEN last_v + 1 ELSE 1 END FROM last_volume, horizon"""


def forecast_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive recursive forecasts for August-December 2020, one row per fully forecast merchant."""
    table = scoring_table_stage(spark, data_dir)
    root = _state_root(spark, "forecast_wide_table", data_dir, {"months": HORIZON_MONTHS})
    res = run_month_loop(table, HORIZON_MONTHS, last_value_plus(0.0), "recursive", root)
    return forecasts_wide(res.predictions, HORIZON_MONTHS)


FORECAST_WIDE_TABLE_SQL = "WITH " + _LAST_VOLUME_CTE + """
SELECT merchant_id, last_v AS m_2020_08, last_v AS m_2020_09, last_v AS m_2020_10, last_v AS m_2020_11,
       last_v AS m_2020_12 FROM last_volume"""


def build_backtest_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and scoring rows of every backtest month; no fold learns from its own month or later."""
    panel = volume_panel(common.feed(spark, data_dir), month_end_only=True)
    folds = backtest_folds(panel, BACKTEST_MONTHS)
    table = folds.join(encoded_registry_stage(spark, data_dir), "merchant_id").select(*folds.columns, *ENCODED_COLUMNS[1:])
    return write_and_reload(table, common.output_root(spark, "backtest_folds", data_dir), "folds", partition_by=["fold"],
                            open_files=len(BACKTEST_MONTHS))


def portfolio_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly volume of history and forecasts: in total, per region, and per region and business class."""
    rows = scoring_table_stage(spark, data_dir).select("merchant_id", "period", "volume", "is_future")
    wide = forecast_wide_table(spark, data_dir)
    forecast = F.explode(F.array(*[F.struct(F.lit(m).cast("date").alias("period"), F.col(month_column(m)).alias("volume"))
                                   for m in HORIZON_MONTHS])).alias("f")
    ahead = wide.select("merchant_id", forecast).select("merchant_id", "f.period", "f.volume", F.lit(1).alias("is_future"))
    clean = read_table(spark, common.output_root(spark, "features", data_dir), "registry_clean")
    merchants = clean.select("merchant_id", state_region(F.col("state")).alias("region"), "macro_class")
    volumes = rows.where(F.col("is_future") == 0).unionByName(ahead).join(merchants, "merchant_id")
    return volume_by_group(volumes)


PORTFOLIO_OUTLOOK_SQL = "WITH " + _LAST_VOLUME_CTE + """,
volumes AS (
    SELECT merchant_id, period, volume, 0 AS is_forecast FROM repaired WHERE merchant_id IN (SELECT merchant_id FROM clean)
    UNION ALL SELECT merchant_id, period, last_v, 1 FROM last_volume, horizon
),
placed AS (SELECT v.*, """ + REGION_SQL + """ AS region, macro_class FROM volumes v JOIN clean USING (merchant_id)),
sums AS (
    SELECT period, CASE GROUPING(region, macro_class) WHEN 3 THEN 'total' WHEN 1 THEN 'region' ELSE 'class' END AS level,
           region, macro_class, COUNT(*) AS n_merchants, SUM(volume) AS volume, MAX(is_forecast) AS is_forecast
    FROM placed GROUP BY GROUPING SETS ((period), (period, region), (period, region, macro_class))
)
SELECT s.period, s.level, s.region, s.macro_class, s.n_merchants, s.volume,
       CASE WHEN t.volume <> 0 THEN s.volume / t.volume END AS share, s.is_forecast
FROM sums s JOIN sums t ON t.period = s.period AND t.level = 'total'"""


# --------------------------------------------------------------------------------------------
# Model fits
# --------------------------------------------------------------------------------------------
def _forest_and_july(spark: SparkSession, data_dir: str, candidate: dict | None) -> tuple[MLModel, DataFrame]:
    """A random forest fitted on the months before July 2020, and the July 2020 rows of the model table."""
    t = model_table_before(spark, data_dir, "2020-07-01")
    learner = learner_from_candidate(dict(DEFAULT_CANDIDATE, **(candidate or {})))
    return learner.fit(t.where(F.col("period") < F.lit("2020-07-01").cast("date"))), t.where(in_month(F.col("period"), "2020-07-31"))


def fit_random_forest(spark: SparkSession, data_dir: str, candidate: dict | None = None) -> DataFrame:
    """Random forest on months before July 2020, predicting every July 2020 model-table row."""
    model, july = _forest_and_july(spark, data_dir, candidate)
    model.save(common.output_root(spark, "fit_random_forest", data_dir) + "/model")
    return model.predict(july).select(
        "merchant_id", "period", F.col("volume").alias("actual"), F.col("prediction").cast("double").alias("prediction"))


def saved_forecaster(spark: SparkSession, data_dir: str, candidate: dict | None = None) -> tuple[MLModel, DataFrame]:
    """The random forest of :func:`fit_random_forest` and the encoded merchants, both saved and read back.

    This is all that later forecasts need, so they can be made without the training data.
    """
    fit_random_forest(spark, data_dir, candidate)
    root = common.output_root(spark, "fit_random_forest", data_dir)
    encoded = write_and_reload(encoded_registry_stage(spark, data_dir), root, "registry_features")
    return load_model(spark, f"{root}/model"), encoded


def forecast_new_merchants(spark: SparkSession, data_dir: str, candidate: dict | None = None) -> DataFrame:
    """Monthly volume to expect of registered merchants that have none yet, beside the estimate they declared.

    A random forest learns the mean volume of the merchants with volume from their registry attributes. The
    encoders are fitted on these merchants alone, so a new merchant's forecast depends on no other new one.
    Attribute values that only new merchants have count as rare or unknown. Model and encoders are saved.
    """
    root = common.output_root(spark, "forecast_new_merchants", data_dir)
    registry, active = common.registry(spark, data_dir), active_merchants(common.feed(spark, data_dir), month_end_only=True)
    known = checkpointed(clean_registry(registry, active))
    new = clean_registry(registry, registry.select("merchant_id").distinct().join(active, "merchant_id", "left_anti"))
    encoding = RegistryEncoder().fit(known)
    encoding.save(root)
    means = audit_estimates(common.repaired(spark, data_dir), known).select("merchant_id", "mean_volume")
    # The merchant id only orders the rows; as a feature it would tell new merchants apart.
    train = encoding.transform(known).join(means, "merchant_id").withColumnRenamed("merchant_id", "_merchant")
    learner = replace(learner_from_candidate(dict(DEFAULT_CANDIDATE, **(candidate or {}))), target="mean_volume")
    model = learner.fit(train)
    model.save(f"{root}/model")
    predicted = model.predict(encoding.transform(new)).select("merchant_id", "prediction")
    return new.select("merchant_id", "volume_estimate").join(predicted, "merchant_id")


def explain_forecasts(spark: SparkSession, data_dir: str, candidate: dict | None = None) -> DataFrame:
    """How much the July 2020 error of the random forest grows when one feature's values are dealt out at random.

    Shows what drives the forecasts and which features could go; see :func:`permutation_importance`.
    """
    return permutation_importance(*_forest_and_july(spark, data_dir, candidate))


def fit_boosted_trees(spark: SparkSession, data_dir: str, candidate: dict | None = None) -> DataFrame:
    """Boosted trees with per-round training/validation loss; refit with the best round count."""
    cand = dict({"learner": "boosted_trees", "num_trees": 100, "max_depth": 5, "learning_rate": 0.1,
                 "min_rows_per_leaf": None, "random_state": 1}, **(candidate or {}))
    t = model_table_before(spark, data_dir, "2020-07-01")
    train = in_fixed_order(t.where(F.col("period") < F.lit("2020-06-01").cast("date")))
    valid = t.where(in_month(F.col("period"), "2020-06-30"))
    learner = learner_from_candidate(cand)
    features = feature_columns(train)
    probe = learner._estimator().fit(assemble(train, features))
    train_curve = probe.evaluateEachIteration(assemble(train, features), "squared")
    valid_curve = probe.evaluateEachIteration(assemble(valid, features), "squared")
    best = min(range(len(valid_curve)), key=lambda i: (valid_curve[i], i))
    whole = in_fixed_order(t.where(F.col("period") < F.lit("2020-07-01").cast("date")))
    refit = learner._estimator(best + 1).fit(assemble(whole, features))
    MLModel(refit, features).save(common.output_root(spark, "fit_boosted_trees", data_dir) + "/model")
    rows = [(i + 1, float(a), float(b), int(i == best)) for i, (a, b) in enumerate(zip(train_curve, valid_curve))]
    curve = spark.createDataFrame(rows, "round int, train_mse double, valid_mse double, best int")
    return write_and_reload(curve, common.output_root(spark, "fit_boosted_trees", data_dir), "loss_curve")


def fit_categorical_boosting(spark: SparkSession, data_dir: str, candidate: dict | None = None) -> DataFrame:
    """Boosting over target-encoded categorical columns, with early stopping; predicts July 2020."""
    cand = dict({"learner": "categorical_boosting"}, **(candidate or {}))
    t = model_table_before(spark, data_dir, "2020-07-01")
    train = t.where(F.col("period") < F.lit("2020-07-01").cast("date"))
    model = learner_from_candidate(cand).fit(train)
    model.save(common.output_root(spark, "fit_categorical_boosting", data_dir) + "/model")
    scored = model.predict(t.where(in_month(F.col("period"), "2020-07-31")))
    return scored.select("merchant_id", "period", F.col("volume").alias("actual"), F.col("prediction").cast("double").alias("prediction"))


def score_saved_model(spark: SparkSession, data_dir: str, learner: TreeLearner | None = None) -> DataFrame:
    """Fit categorical boosting before July 2020, save it, and forecast August from the saved copy.

    July is the validation month. Merchants that the fit never saw (``seen`` 0) are scored too.
    """
    table = scoring_table_stage(spark, data_dir)
    train = table.where(F.col("period") < F.lit("2020-07-01").cast("date"))
    fitted = (learner or TreeLearner("categorical_boosting")).fit_validated(train, table.where(in_month(F.col("period"), "2020-07-31")))
    path = common.output_root(spark, "score_saved_model", data_dir) + "/model"
    fitted.save(path)
    august = table.where(in_month(F.col("period"), "2020-08-31"))
    before = fitted.predict(august).select("merchant_id", F.col("prediction").alias("fitted_prediction"))
    after = load_model(spark, path).predict(august).select("merchant_id", "period", "prediction")
    known = train.select("merchant_id").distinct().withColumn("seen", F.lit(1))
    return after.join(before, "merchant_id").join(known, "merchant_id", "left").select(
        "merchant_id", "period", F.coalesce("seen", F.lit(0)).alias("seen"), "fitted_prediction", "prediction")


# --------------------------------------------------------------------------------------------
# Walk-forward backtest, horizon forecast, parameter search
# --------------------------------------------------------------------------------------------
def run_backtest(table: DataFrame, learner, state_root: str, months=BACKTEST_MONTHS, feedback: str = "recursive",
                 vectors: DataFrame | None = None) -> DataFrame:
    """Month loop over the backtest months; the true targets of those months are hidden from
    every fit and feature and used only to score. Returns period, n_scored, mse, mae.

    ``vectors`` are the learner's feature vectors of the rows before the first month, if they exist already."""
    actuals = table.where(F.col("period") >= F.trunc(F.lit(months[0]).cast("date"), "month")).select("merchant_id", "period", "volume")
    res = run_month_loop(table, months, learner, feedback, state_root, vectors=vectors)
    errs = scoring_errors(res.predictions, actuals)
    return monthly_errors(errs).select("period", F.col("n").alias("n_scored"), "mse", "mae")


def backtest_forecasts(spark: SparkSession, data_dir: str, candidate: dict | None = None) -> DataFrame:
    """Walk-forward backtest March-July 2020 with one candidate; writes the fold metrics."""
    cand = dict(DEFAULT_CANDIDATE, **(candidate or {}))
    learner = learner_from_candidate(cand)
    table = model_table_before(spark, data_dir, "2020-03-01")
    root = _state_root(spark, "backtest_forecasts", data_dir, {"candidate": cand, "months": BACKTEST_MONTHS})
    metrics = run_backtest(table, learner, root)
    return write_and_reload(metrics, root, "fold_metrics")


def forecast_horizon(spark: SparkSession, data_dir: str, candidate: dict | None = None) -> DataFrame:
    """Recursive forecasts August-December 2020; writes the filled panel, model and wide table."""
    cand = dict(DEFAULT_CANDIDATE, **(candidate or {}))
    learner = learner_from_candidate(cand)
    table = scoring_table_stage(spark, data_dir)
    root = _state_root(spark, "forecast_horizon", data_dir, {"candidate": cand, "months": HORIZON_MONTHS})
    res = run_month_loop(table, HORIZON_MONTHS, learner, "recursive", root)
    write_table(res.horizon, root, "filled_panel", partition_by=["period"])
    return write_and_reload(forecasts_wide(res.predictions, HORIZON_MONTHS), root, "forecasts_wide")


def rank_candidates(spark: SparkSession, table: DataFrame, candidates: DataFrame, root: str,
                    parallelism: int = 8, months=BACKTEST_MONTHS) -> DataFrame:
    """Backtest every candidate with a known learner name and rank by mean monthly MAE.

    Names are checked before any fit; unknown names get valid 0 and null metrics and rank.
    Each finished candidate is written under ``root`` and skipped when the search reruns.
    Candidates run concurrently: a tree fit spends much of its time in driver-side split
    selection, so several fits share the cluster well. The feature vectors of the months before the
    first fold are equal for all candidates but those of categorical boosting, so they are made once.
    """
    cands = [r.asDict() for r in candidates.collect()]
    valid = [c for c in cands if c["learner"] in LEARNERS]
    learners = {c["candidate_id"]: learner_from_candidate(c) for c in valid}
    open_candidates = [c for c in valid if not table_exists(spark, root, f"candidate_{c['candidate_id']}")]
    sharing = [learner for c in open_candidates if (learner := learners[c["candidate_id"]]).reuses_vectors]
    before = table.where(F.col("period") < F.trunc(F.lit(months[0]).cast("date"), "month"))
    shared = checkpointed(sharing[0].vectors(before)) if sharing else None

    def run(c: dict) -> None:
        name, learner = f"candidate_{c['candidate_id']}", learners[c["candidate_id"]]
        metrics = run_backtest(table, learner, f"{root}/{name}_state", months, vectors=shared if learner.reuses_vectors else None)
        summary = mean_errors(metrics.withColumnRenamed("n_scored", "n")).select(
            F.lit(c["candidate_id"]).cast("long").alias("candidate_id"), "mean_mae", "mean_mse")
        write_table(summary, root, name)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(run, open_candidates))
    ids = spark.createDataFrame([(c["candidate_id"], int(c["learner"] in LEARNERS)) for c in cands], "candidate_id long, valid int")
    if valid:
        results = None
        for c in valid:
            part = read_table(spark, root, f"candidate_{c['candidate_id']}")
            results = part if results is None else results.unionByName(part)
        joined = ids.join(results, "candidate_id", "left")
    else:
        joined = ids.select("candidate_id", "valid", F.lit(None).cast("double").alias("mean_mae"),
                            F.lit(None).cast("double").alias("mean_mse"))
    # One row per candidate: the candidate list is a fixed-size input.
    w = Window.orderBy(F.col("mean_mae").asc(), F.col("candidate_id").asc())
    ranked = joined.where(F.col("valid") == 1).withColumn("rank", F.row_number().over(w).cast("int"))
    unranked = joined.where(F.col("valid") == 0).withColumn("rank", F.lit(None).cast("int"))
    return ranked.unionByName(unranked).select("candidate_id", "valid", "mean_mae", "mean_mse", "rank")


def search_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every tuning candidate by its walk-forward backtest error; writes the results."""
    table = model_table_before(spark, data_dir, "2020-03-01")
    root = _state_root(spark, "search_parameters", data_dir, {"months": BACKTEST_MONTHS})
    out = rank_candidates(spark, table, common.candidates(spark, data_dir), root)
    return write_and_reload(out, root, "search_results")
