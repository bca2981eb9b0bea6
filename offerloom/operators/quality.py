"""Data-quality checks.

Every check returns rows ``(check, subject, observed, expected, passed)`` so
that suites can be unioned, stored as the next run's baseline and either
reported or raised.  Each check is one or two aggregates over the table;
nothing is collected except the small result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerloom.functions.dates import week_end
from offerloom.functions.ranking import materialize
from offerloom.operators import conform as C
from offerloom.sources.feeds import path_exists

RESULT_COLS = ("check", "subject", "observed", "expected", "passed")


def result(check, subject, observed, expected, passed) -> list[Column]:
    def lit(v):
        return v if isinstance(v, Column) else F.lit(v)

    return [
        lit(check).cast("string").alias("check"),
        lit(subject).cast("string").alias("subject"),
        lit(observed).cast("double").alias("observed"),
        lit(expected).cast("double").alias("expected"),
        F.when(lit(passed), 1).otherwise(0).cast("int").alias("passed"),
    ]


def union_results(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), list(frames))


class CheckFailed(RuntimeError):
    """Raised by ``run_checks`` in raising mode when a check fails."""


# ---------------------------------------------------------------- schema and casts


def check_schema(df: DataFrame, expected: T.StructType, subject: str = "table") -> DataFrame:
    """Column names and types against the declared schema (one row per difference
    kind: missing, extra, wrong type, order)."""
    spark = df.sparkSession
    actual = {f.name: f.dataType.simpleString() for f in df.schema}
    want = {f.name: f.dataType.simpleString() for f in expected}
    missing = [c for c in want if c not in actual]
    extra = [c for c in actual if c not in want]
    wrong = [c for c in want if c in actual and actual[c] != want[c]]
    shared = [c for c in df.columns if c in want]
    order_ok = shared == [c for c in want if c in actual]
    rows = [
        ("schema_missing", subject, float(len(missing)), 0.0, int(not missing)),
        ("schema_extra", subject, float(len(extra)), 0.0, int(not extra)),
        ("schema_type", subject, float(len(wrong)), 0.0, int(not wrong)),
        ("schema_order", subject, 0.0 if order_ok else 1.0, 0.0, int(order_ok)),
    ]
    return spark.createDataFrame(rows, "check string, subject string, observed double, expected double, passed int")


def cast_check(df: DataFrame, table: str, columns, dtype: str = "bigint") -> DataFrame:
    """Share of non-null values of each text column that fail to cast; a
    column whose non-null values all fail fails the check."""
    aggs = []
    for c in columns:
        v = F.trim(F.col(c))
        aggs += [
            F.count(F.col(c)).alias(f"{c}__n"),
            F.count_if(F.col(c).isNotNull() & v.try_cast(dtype).isNull()).alias(f"{c}__bad"),
        ]
    stats = df.agg(*aggs)
    rows = [
        stats.select(
            *result(
                "cast",
                f"{table}.{c}",
                F.when(F.col(f"{c}__n") > 0, F.col(f"{c}__bad") / F.col(f"{c}__n")).otherwise(0.0),
                1.0,
                ~((F.col(f"{c}__n") > 0) & (F.col(f"{c}__bad") == F.col(f"{c}__n"))),
            )
        )
        for c in columns
    ]
    return union_results(rows)


def check_duplicates(df: DataFrame, table: str, keys, tol: float = 0.05) -> DataFrame:
    """Distinct key values that occur on more than one row, over all rows."""
    keys = list(keys)
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    stats = per_key.agg(F.sum("_n").alias("_rows"), F.count_if(F.col("_n") > 1).alias("_dup"))
    obs = F.when(F.col("_rows") > 0, F.col("_dup") / F.col("_rows")).otherwise(0.0)
    return stats.select(*result("duplicates", f"{table}:{','.join(keys)}", obs, tol, obs <= tol))


def check_values(df: DataFrame, required=(), start_end=None, constant_cols=None) -> DataFrame:
    """Required columns without nulls, start not after end, no constant column."""
    constant_cols = list(df.columns if constant_cols is None else constant_cols)
    aggs = [F.count_if(F.col(c).isNull()).alias(f"req__{c}") for c in required]
    if start_end:
        s, e = start_end
        aggs.append(F.count_if(F.col(s).isNotNull() & F.col(e).isNotNull() & (F.col(s) > F.col(e))).alias("_order"))
    aggs += [F.count_distinct(F.col(c)).alias(f"const__{c}") for c in constant_cols]
    stats = df.agg(*aggs)
    rows = [stats.select(*result("required", c, F.col(f"req__{c}"), 0.0, F.col(f"req__{c}") == 0)) for c in required]
    if start_end:
        rows.append(stats.select(*result("start_before_end", ",".join(start_end), F.col("_order"), 0.0, F.col("_order") == 0)))
    rows += [
        stats.select(*result("constant", c, F.col(f"const__{c}"), 2.0, F.col(f"const__{c}") > 1))
        for c in constant_cols
    ]
    return union_results(rows)


def check_key_coverage(left: DataFrame, right: DataFrame, key: str, subject: str, min_overlap: float = 0.75) -> DataFrame:
    """Equal, subset and overlap of the distinct non-null key sets."""
    lk = left.select(key).filter(F.col(key).isNotNull()).distinct().withColumn("_l", F.lit(1))
    rk = right.select(key).filter(F.col(key).isNotNull()).distinct().withColumn("_r", F.lit(1))
    j = lk.join(rk, key, "full")
    stats = j.agg(
        F.count_if(F.col("_l").isNull() | F.col("_r").isNull()).alias("_one_side"),
        F.count_if(F.col("_l").isNotNull() & F.col("_r").isNull()).alias("_left_only"),
        F.count_if(F.col("_l").isNotNull() & F.col("_r").isNotNull()).alias("_shared"),
        F.count_if(F.col("_l").isNotNull()).alias("_left"),
    )
    overlap = F.when(F.col("_left") > 0, F.col("_shared") / F.col("_left")).otherwise(0.0)
    return union_results(
        [
            stats.select(*result("equal", subject, F.col("_one_side"), 0.0, F.col("_one_side") == 0)),
            stats.select(*result("subset", subject, F.col("_left_only"), 0.0, F.col("_left_only") == 0)),
            stats.select(*result("overlap", subject, overlap, min_overlap, overlap >= min_overlap)),
        ]
    )


def statistics_of(df: DataFrame, subject: str, statistics: dict[str, Column]) -> DataFrame:
    """One row (``subject``, ``observed``) for each aggregate of ``df``, all from one pass."""
    wide = df.agg(*[v.cast("double").alias(name) for name, v in statistics.items()])
    long = wide.unpivot([], list(statistics), "_name", "observed")
    return long.select(F.concat(F.lit(f"{subject}."), F.col("_name")).alias("subject"), "observed")


def check_totals(current: DataFrame, baseline: DataFrame, tol: float | dict[str, float] = 0.05) -> DataFrame:
    """Statistics against those of a source table or an earlier run, by relative change.

    Both have (``subject``, ``observed``).  ``tol`` holds for all statistics
    or is given by subject (others: 0.05).  A statistic that the baseline
    lacks is new and passes; one that only the baseline has, or that became
    null, fails.
    """
    before = baseline.select("subject", F.col("observed").alias("_before"), F.lit(1).alias("_known"))
    both = current.select("subject", "observed", F.lit(1).alias("_here")).join(before, "subject", "full")
    x, y = F.col("observed"), F.col("_before")
    if isinstance(tol, dict):
        most = F.coalesce(F.create_map(*[F.lit(v) for pair in tol.items() for v in pair])[F.col("subject")], F.lit(0.05)) if tol else F.lit(0.05)
    else:
        most = F.lit(tol)
    near = F.coalesce(F.abs(x - y) <= most * F.abs(y), F.lit(False))
    passed = F.col("_here").isNotNull() & (F.col("_known").isNull() | x.eqNullSafe(y) | near)
    return both.select(*result("total", F.col("subject"), x, y, passed))


# ---------------------------------------------------------------- time series checks


def check_outlier_days(daily: DataFrame, date_col: str, value_col: str, tol: float = 0.05, days: int = 7, history: int = 365) -> DataFrame:
    """Each of the last ``days`` days against the mean of the same weekday over
    the previous ``history`` days, as relative deviation."""
    d = daily.select(F.col(date_col).alias("_d"), F.col(value_col).alias("_v"))
    last = d.agg(F.max("_d").alias("_last"))
    recent = d.crossJoin(F.broadcast(last)).filter(F.col("_d") > F.date_sub("_last", days)).select("_d", "_v")
    hist = d.select(F.col("_d").alias("_h"), F.col("_v").alias("_hv"))
    j = recent.join(
        hist,
        (F.col("_h") >= F.date_sub("_d", history))
        & (F.col("_h") <= F.date_sub("_d", 1))
        & (F.dayofweek("_h") == F.dayofweek("_d"))
        & (F.pmod(F.datediff("_d", "_h"), F.lit(7)) == 0),
        "left",
    )
    agg = j.groupBy("_d", "_v").agg(F.avg("_hv").alias("_exp"))
    obs = F.try_divide(F.col("_v"), F.when(F.col("_exp") != 0, F.col("_exp"))) - 1
    return agg.select(
        *result("outlier_day", F.date_format("_d", "yyyy-MM-dd"), obs, F.col("_exp"), F.coalesce(F.abs(obs) <= tol, F.lit(False)))
    )


def check_outlier_weeks(weekly: DataFrame, week_col: str, metrics, threshold: float = 3.0, floor: float = 0.001) -> DataFrame:
    """z-score of each weekly metric against the mean across weeks, with the
    standard deviation floored."""
    rows = []
    for m in metrics:
        stats = weekly.agg(F.avg(m).alias("_mu"), F.stddev_samp(m).alias("_sd"))
        z = (F.col(m) - F.col("_mu")) / F.greatest(F.coalesce(F.col("_sd"), F.lit(0.0)), F.lit(floor))
        rows.append(
            weekly.crossJoin(F.broadcast(stats)).select(
                *result(m, F.date_format(week_col, "yyyy-MM-dd"), z, threshold, F.abs(z) <= threshold)
            )
        )
    return union_results(rows)


def check_rows_per_key(df: DataFrame, key: str, tol: float = 0.05, subject_fmt: str | None = "yyyy-MM-dd") -> DataFrame:
    """Keys whose row count strays from the mean count by more than ``tol``."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    mean = counts.agg(F.avg("_n").alias("_mean"))
    subj = F.date_format(key, subject_fmt) if subject_fmt else F.col(key).cast("string")
    rel = F.abs(F.col("_n") / F.col("_mean") - 1)
    return counts.crossJoin(F.broadcast(mean)).select(*result("rows_per_key", subj, F.col("_n"), F.col("_mean"), rel <= tol))


def check_feature_drift(new: DataFrame, old: DataFrame, week_col: str, columns, tol: float = 0.05) -> DataFrame:
    """Per week, column and aggregate (mean, share of nulls): abs(new/old - 1) > tol fails."""
    def profile(df, tag):
        aggs = []
        for c in columns:
            aggs += [F.avg(c).alias(f"{c}|mean"), F.avg(F.col(c).isNull().cast("double")).alias(f"{c}|nulls")]
        wide = df.groupBy(week_col).agg(*aggs)
        names = [a for c in columns for a in (f"{c}|mean", f"{c}|nulls")]
        return wide.unpivot(week_col, names, "metric", tag)

    j = profile(new, "_new").join(profile(old, "_old"), [week_col, "metric"])
    rel = F.try_divide(F.col("_new"), F.col("_old")) - 1
    same = F.col("_new").eqNullSafe(F.col("_old"))
    return j.select(
        *result(
            "drift",
            F.concat_ws("|", F.date_format(week_col, "yyyy-MM-dd"), F.col("metric")),
            rel,
            tol,
            same | F.coalesce(F.abs(rel) <= tol, F.lit(False)),
        )
    )


def check_feature_table(new: DataFrame, previous: DataFrame, columns, tol: float = 0.05, member: str = "mbrshp_sid", week: str = "week_end") -> DataFrame:
    """Validate a new member feature table against the previous run's.

    For weeks that both have: drift of each column's mean and share of nulls.
    For the new table: weeks whose means stray from the other weeks', and
    members and weeks with more or fewer rows than usual (members are counted
    by their number of rows, so the result stays small).
    """
    drift = check_feature_drift(new, previous, week, columns, tol)
    weekly = new.groupBy(week).agg(*[F.avg(c).alias(f"mean_{c}") for c in columns])
    outliers = check_outlier_weeks(weekly, week, [f"mean_{c}" for c in columns])
    rows = new.groupBy(member).agg(F.count(F.lit(1)).alias("rows")).groupBy("rows").agg(F.count(F.lit(1)).alias("members"))
    usual = rows.agg(F.max_by("rows", "members").alias("_usual"))
    per_member = rows.crossJoin(F.broadcast(usual)).select(
        *result("rows_per_member", F.concat(F.col("members"), F.lit(" members")), F.col("rows"), F.col("_usual"), F.col("rows") == F.col("_usual"))
    )
    return union_results([drift, outliers, per_member, check_rows_per_key(new, week, tol)])


# ---------------------------------------------------------------- control totals


def source_control_totals(lines: DataFrame) -> DataFrame:
    """Daily sales, baskets and lines in total, for fuel and for non-fuel.

    Lines are first reduced per basket and day (the lines are already
    partitioned by basket), so the distinct basket counts are plain sums and
    no distinct-aggregate expansion is needed."""
    l = C.distinct_lines(lines)
    fuel = F.coalesce(F.col("sales_ctgry_cd") == C.FUEL, F.lit(False))
    amt = F.coalesce(F.col("extended_prc_amt"), F.lit(0.0))
    per_basket = l.groupBy("purch_dt", "purch_hdr_id").agg(
        F.sum(amt).alias("_s"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(fuel, amt).otherwise(0.0)).alias("_fs"),
        F.count_if(fuel).alias("_fn"),
    )
    daily = per_basket.groupBy("purch_dt").agg(
        F.sum("_s").alias("total_sales"),
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("_n").alias("total_lines"),
        F.sum("_fs").alias("fuel_sales"),
        F.count_if(F.col("_fn") > 0).alias("fuel_trips"),
        F.sum("_fn").alias("fuel_lines"),
        F.count_if(F.col("_n") > F.col("_fn")).alias("nonfuel_trips"),
    )
    return daily.select(
        "purch_dt",
        "total_sales",
        "total_trips",
        F.col("total_lines").cast("bigint").alias("total_lines"),
        "fuel_sales",
        "fuel_trips",
        F.col("fuel_lines").cast("bigint").alias("fuel_lines"),
        (F.col("total_sales") - F.col("fuel_sales")).alias("nonfuel_sales"),
        "nonfuel_trips",
        (F.col("total_lines") - F.col("fuel_lines")).cast("bigint").alias("nonfuel_lines"),
    )


def payment_control_totals(payments: DataFrame, baskets: DataFrame) -> DataFrame:
    """Daily amount, distinct baskets and rows per tender type."""
    p = C.conform_payments(payments, baskets)
    return p.groupBy("purch_dt", "tender_type_cd").agg(
        F.sum("sales_pymt_amt").cast("decimal(19,2)").alias("amount"),
        F.count_distinct("purch_hdr_id").alias("baskets"),
        F.count(F.lit(1)).alias("payment_rows"),
    )


def control_totals_by_key(lines: DataFrame, payments: DataFrame, baskets: DataFrame) -> DataFrame:
    """Amount, baskets and rows of lines and payments, in total and for fuel
    baskets, per store and day and per member.

    Rows are first summed up per basket, where both tables are partitioned
    anyway, so that counting baskets needs no distinct count and a member with
    very many lines costs one row for each basket.
    """
    b = C.distinct_baskets(baskets).select("purch_hdr_id", "mbrshp_sid", "site_nbr", "purch_dt", "sales_channel_id")
    sources = {
        "lines": C.distinct_lines(lines).select("purch_hdr_id", F.col("extended_prc_amt").alias("_a")),
        "payments": C.distinct_payments(payments).select("purch_hdr_id", F.col("sales_pymt_amt").cast("double").alias("_a")),
    }
    fuel = F.col("sales_channel_id") == "FUEL"
    totals = {
        "amount": F.sum("_s"),
        "baskets": F.count(F.lit(1)),
        "row_count": F.sum("_n"),
        "fuel_amount": F.sum(F.when(fuel, F.col("_s")).otherwise(0.0)),
        "fuel_baskets": F.count_if(fuel),
        "fuel_row_count": F.sum(F.when(fuel, F.col("_n")).otherwise(0)),
    }
    keys = {"site_nbr": "int", "purch_dt": "date", "mbrshp_sid": "bigint"}
    parts = []
    for source, rows in sources.items():
        per_basket = rows.groupBy("purch_hdr_id").agg(F.coalesce(F.sum("_a"), F.lit(0.0)).alias("_s"), F.count(F.lit(1)).alias("_n")).join(b, "purch_hdr_id")
        for grain, by in (("store_day", ("site_nbr", "purch_dt")), ("member", ("mbrshp_sid",))):
            grouped = per_basket.dropna(subset=["mbrshp_sid"]) if grain == "member" else per_basket
            grouped = grouped.groupBy(*by).agg(*[v.alias(k) for k, v in totals.items()])
            parts.append(
                grouped.select(
                    F.lit(source).alias("source"),
                    F.lit(grain).alias("grain"),
                    *[F.col(k) if k in by else F.lit(None).cast(kind).alias(k) for k, kind in keys.items()],
                    *totals,
                )
            )
    return union_results(parts)


def reconcile(ours: DataFrame, theirs: DataFrame, keys, value: str, tol: float = 0.001) -> DataFrame:
    """Full outer match of two extracts on ``keys``; ``value`` compared by
    ``abs(2(a-b)/(a+b))`` (0 when both are 0, null when a side is missing)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    a = ours.select(*keys, F.col(value).alias("ours"))
    b = theirs.select(*keys, F.col(value).alias("theirs"))
    j = a.join(b, keys, "full")
    o, t = F.col("ours"), F.col("theirs")
    rel = F.when(o.isNull() | t.isNull(), F.lit(None).cast("double")).when((o == 0) & (t == 0), 0.0).otherwise(
        F.abs(F.try_divide(2 * (o - t), o + t))
    )
    return j.select(*keys, "ours", "theirs", rel.alias("rel_diff"), F.when(rel <= tol, 1).otherwise(0).alias("matched"))


def reconcile_columns(ours: DataFrame, theirs: DataFrame, keys, text_cols=(), num_cols=(), tol: float = 0.001) -> DataFrame:
    """Count deviant rows per column after a full outer join: text null-safely
    equal, numbers within the relative tolerance."""
    keys = list(keys)
    a = ours.select(*keys, *[F.col(c).alias(f"a_{c}") for c in (*text_cols, *num_cols)], F.lit(1).alias("_a"))
    b = theirs.select(*keys, *[F.col(c).alias(f"b_{c}") for c in (*text_cols, *num_cols)], F.lit(1).alias("_b"))
    j = a.join(b, keys, "full")
    aggs = [F.count_if(F.col("_a").isNull() | F.col("_b").isNull()).alias("missing")]
    for c in text_cols:
        aggs.append(F.count_if(~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))).alias(c))
    for c in num_cols:
        x, y = F.col(f"a_{c}"), F.col(f"b_{c}")
        rel = F.abs(F.try_divide(2 * (x - y), x + y))
        bad = ~(x.eqNullSafe(y) | F.coalesce(rel <= tol, F.lit(False)))
        aggs.append(F.count_if(bad).alias(c))
    stats = j.agg(*aggs)
    cols = ["missing", *text_cols, *num_cols]
    return union_results([stats.select(*result("reconcile", c, F.col(c), 0.0, F.col(c) == 0)) for c in cols])


def last_passing(log: DataFrame, run: str) -> DataFrame:
    """(``subject``, ``observed``) of the newest run before ``run`` whose checks all passed.

    Of a run that was repeated, only the last try counts.
    """
    tries = log.filter(F.col("run") < run).groupBy("run").agg(F.max_by("run_passed", "run_at").alias("_passed"), F.max("run_at").alias("run_at"))
    best = tries.filter(F.col("_passed") == 1).orderBy(F.desc("run")).limit(1).select("run", "run_at")
    return log.filter(F.col("check") == "total").join(F.broadcast(best), ["run", "run_at"], "left_semi").select("subject", "observed")


def run_checks(
    results: DataFrame | None = None,
    raise_on_fail: bool = False,
    log_path: str | None = None,
    run: str | None = None,
    statistics: DataFrame | None = None,
    tol: float | dict[str, float] = 0.05,
) -> DataFrame:
    """Run a suite of checks and remember how it went.

    ``results`` are rows of other checks.  ``statistics`` (see
    ``statistics_of``) are compared with those of the last run that passed,
    which the log at ``log_path`` holds; the first run passes.  The log is
    only ever appended to, one small batch of rows for each run, with
    ``run_passed`` telling whether all of its checks passed, so a failed run
    never becomes the baseline.  ``run`` names the run; names sort by time,
    such as dates do.  With ``raise_on_fail`` a failure stops the caller once
    it is logged.
    """
    if statistics is not None:
        if not log_path or run is None:
            raise ValueError("statistics are compared between runs, which needs log_path and run")
        spark = statistics.sparkSession
        known = last_passing(spark.read.parquet(log_path), run) if path_exists(spark, log_path) else statistics.limit(0)
        totals = check_totals(statistics, known, tol)
        results = totals if results is None else results.unionByName(totals)
    if log_path:
        results = materialize(results)
        passed = results.agg(F.coalesce(F.min("passed"), F.lit(1))).first()[0]
        entry = results.withColumns({"run": F.lit(run), "run_at": F.current_timestamp(), "run_passed": F.lit(passed)})
        entry.coalesce(1).write.mode("append").parquet(log_path)
    if raise_on_fail:
        failed = results.filter(F.col("passed") == 0).limit(20).collect()
        if failed:
            raise CheckFailed("; ".join(f"{r['check']}:{r['subject']}={r['observed']}" for r in failed))
    return results


def week_counts(baskets: DataFrame) -> DataFrame:
    """Distinct baskets per week with sales: input of the weekly checks."""
    b = C.distinct_baskets(baskets).withColumn("week_end", week_end("purch_dt"))
    return b.groupBy("week_end").agg(F.count(F.lit(1)).cast("double").alias("trips"), F.sum("tot_sales_amt").alias("sales"))
