"""Category profiles at a hierarchy level, and exclusion inheritance.

Profiles aggregate the eligible line population to one row per category.
Categories come from the item-master lookup, whose size does not grow with
the facts, so per-category results and the rule tables are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerloom.functions.dates import to_date_lit
from offerloom.functions.ranking import first_per_group, materialize
from offerloom.operators import conform as C

SID = "mbrshp_sid"
MONTHS = list(range(1, 13))
LEVEL_ORDER = ("ARTICLE", "AH5", "AH4")


def real_baskets(baskets: DataFrame, members: DataFrame, reserved_prefix: str = "99") -> DataFrame:
    """Basket, member and date of all baskets of real members.

    House accounts have card numbers with the reserved prefix.  They are few
    but buy a lot, so they leave before any shuffle on members."""
    house = F.coalesce(F.col("mbrshp_nbr").startswith(reserved_prefix), F.lit(True))
    headers = C.distinct_baskets(baskets).filter(F.col(SID).isNotNull()).select("purch_hdr_id", SID, "purch_dt")
    headers = headers.join(members.filter(house).select(SID).distinct(), SID, "left_anti")
    return headers.join(members.filter(~house).select(SID).distinct(), SID, "left_semi")


def profile_population(lines: DataFrame, baskets: DataFrame, members: DataFrame, cap: float = 500000.0, reserved_prefix: str = "99", non_merch=C.NON_MERCH_MC) -> DataFrame:
    """Merchandise lines of real members whose yearly spend stays under ``cap``."""
    merch = C.distinct_lines(lines).drop("purch_dt").filter(F.col("mc_cd").isNotNull() & ~F.col("mc_cd").isin(*non_merch))
    headers = real_baskets(baskets, members, reserved_prefix)
    sales = merch.groupBy("purch_hdr_id").agg(F.sum("extended_prc_amt").alias("_s"))
    yearly = headers.join(sales, "purch_hdr_id").groupBy(SID, F.year("purch_dt").alias("_y")).agg(F.sum("_s").alias("_s"))
    capped = yearly.filter(F.col("_s") >= cap).select(SID).distinct()
    return merch.join(headers.join(capped, SID, "left_anti"), "purch_hdr_id").select(
        "purch_hdr_id", "purch_dtl_id", SID, "purch_dt", "article_nbr", "qty_in_units", "extended_prc_amt"
    )


def member_population(mlines: DataFrame, members: DataFrame, cap: float = 500000.0, reserved_prefix: str = "99", non_merch=C.NON_MERCH_MC) -> DataFrame:
    """``profile_population`` from member lines, whose categories it keeps.

    Jobs that have written these lines need not drop repeats and find baskets again."""
    house = F.coalesce(F.col("mbrshp_nbr").startswith(reserved_prefix), F.lit(True))
    merch = mlines.filter(F.col("mc_cd").isNotNull() & ~F.col("mc_cd").isin(*non_merch))
    merch = merch.join(F.broadcast(members.filter(house).select(SID).distinct()), SID, "left_anti")
    merch = merch.join(members.filter(~house).select(SID).distinct(), SID, "left_semi")
    yearly = merch.groupBy(SID, F.year("purch_dt").alias("_y")).agg(F.sum("extended_prc_amt").alias("_s"))
    return merch.join(yearly.filter(F.col("_s") >= cap).select(SID).distinct(), SID, "left_anti")


def in_period(as_of, days: int = 365, col: str = "purch_dt") -> Column:
    a = to_date_lit(as_of)
    return (F.col(col) > F.date_sub(a, days)) & (F.col(col) <= a)


#: Level of the rows of ``category_days`` that count every purchase, with or without category.
ANY = "any"


def category_days(pop: DataFrame, items: DataFrame, levels: Sequence[str] = ("ah5_cd",)) -> DataFrame:
    """Units and sales per member, day and category, for all ``levels`` in one pass.

    A level is a column of the current item version (``ah4_cd``, ``ah5_cd``,
    ``article_nbr``, ``brand_name``), looked up unless ``pop`` has it; ``code``
    is the category there.  Rows of
    the level ``any`` hold all of a member's purchases of a day.  All profile
    figures are sums over these rows, so none needs a distinct count.
    """
    missing = [c for c in levels if c not in pop.columns]
    lines = C.attach_item(pop, items, missing) if missing else pop
    if "brand_name" in levels:
        lines = lines.withColumn("brand_name", F.upper(F.trim("brand_name")))
    sets = [[SID, "purch_dt", *level] for level in [[], *([c] for c in levels)]]
    totals = [F.sum("qty_in_units").alias("units"), F.sum("extended_prc_amt").alias("sales"), *(F.grouping(c).alias(f"_{c}") for c in levels)]
    grouped = lines.groupingSets(sets, SID, "purch_dt", *levels).agg(*totals)
    level = F.coalesce(*(F.when(F.col(f"_{c}") == 0, c) for c in levels), F.lit(ANY))
    days = grouped.select(level.alias("level"), F.coalesce(*levels).alias("code"), SID, "purch_dt", "units", "sales")
    return days.filter((F.col("level") == ANY) | (F.length("code") > 0))


def _categories(df: DataFrame) -> DataFrame:
    return df.filter(F.col("level") != ANY)


def _of_level(df: DataFrame, level: str) -> DataFrame:
    """The rows of one level, with the code under the level's name."""
    return df.filter(F.col("level") == level).select(F.col("code").alias(level), *[c for c in df.columns if c not in ("level", "code")])


def category_activity(days: DataFrame, as_of="2019-06-29", period: int = 365) -> DataFrame:
    """Members, trips, units, sales, their ratios and monthly reach per level and category over the report period."""
    recent = days.filter(in_period(as_of, period))
    per_member = recent.groupBy("level", "code", SID).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("units").alias("units"), F.sum("sales").alias("sales"), F.expr("bit_or(shiftleft(1, month(purch_dt)))").alias("_months")
    )
    g = per_member.groupBy("level", "code").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum("trips").alias("trips"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("sales").alias("sales"),
        *[F.count_if(F.col("_months").bitwiseAND(1 << m) > 0).alias(f"m{m}") for m in MONTHS],
    )
    everyone = g.filter(F.col("level") == ANY).agg(F.max("members").alias("_all"))

    def ratio(a, b):
        return F.try_divide(F.col(a).cast("double"), F.when(F.col(b) != 0, F.col(b)))

    return _categories(g).crossJoin(F.broadcast(everyone)).select(
        "level",
        "code",
        "members",
        "trips",
        "units",
        "sales",
        ratio("sales", "units").alias("unit_price"),
        ratio("sales", "trips").alias("sales_per_trip"),
        ratio("units", "trips").alias("units_per_trip"),
        ratio("sales", "members").alias("sales_per_member"),
        ratio("trips", "members").alias("trips_per_member"),
        ratio("members", "_all").alias("penetration"),
        *[f"m{m}" for m in MONTHS],
    )


def category_seasons(days: DataFrame) -> DataFrame:
    """Units per day in each month over units per day in the year, per level
    and category, using only calendar years with data in both January and
    December."""
    months = days.filter(F.col("level") == ANY).select(F.year("purch_dt").alias("_y"), F.month("purch_dt").alias("_m")).distinct()
    kept = months.groupBy("_y").agg(
        F.max(F.when(F.col("_m") == 1, 1).otherwise(0)).alias("_jan"), F.max(F.when(F.col("_m") == 12, 1).otherwise(0)).alias("_dec")
    ).filter((F.col("_jan") == 1) & (F.col("_dec") == 1)).select("_y")
    month_days = kept.select("_y", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")).select(
        "month", F.dayofmonth(F.last_day(F.make_date("_y", "month", F.lit(1)))).alias("_days")
    ).groupBy("month").agg(F.sum("_days").alias("_mdays"))
    year_days = month_days.agg(F.sum("_mdays").alias("_ydays"))
    cat = _categories(days).withColumn("_y", F.year("purch_dt")).join(F.broadcast(kept), "_y", "left_semi")
    units = cat.groupBy("level", "code", F.month("purch_dt").alias("month")).agg(F.sum("units").alias("_u"))
    cats = units.select("level", "code").distinct()
    grid = cats.crossJoin(F.broadcast(month_days)).crossJoin(F.broadcast(year_days))
    grid = grid.join(units, ["level", "code", "month"], "left").withColumn("_u", F.coalesce("_u", F.lit(0)))
    g = grid.withColumn("_yu", F.sum("_u").over(Window.partitionBy("level", "code")))
    month_rate = F.col("_u") / F.col("_mdays")
    year_rate = F.col("_yu") / F.col("_ydays")
    return g.select("level", "code", F.col("month").cast("int"), F.try_divide(month_rate, F.when(year_rate != 0, year_rate)).alias("season_index"))


def category_cycles(days: DataFrame) -> DataFrame:
    """Mean days between a member's purchase days in a category, pooled over
    members, and its index against the pooled mean gap between any trips.

    The pooled mean of consecutive gaps is (sum of last - first days) over
    (sum of days - 1), so no ordered window is needed.
    """
    per = days.groupBy("level", "code", SID).agg(F.datediff(F.max("purch_dt"), F.min("purch_dt")).alias("_span"), (F.count(F.lit(1)) - 1).alias("_gaps"))
    pooled = per.groupBy("level", "code").agg(F.sum("_span").alias("_span"), F.sum("_gaps").alias("_gaps"))
    pooled = pooled.select("level", "code", F.try_divide(F.col("_span").cast("double"), F.when(F.col("_gaps") > 0, F.col("_gaps"))).alias("cycle_days"))
    trip = pooled.filter(F.col("level") == ANY).agg(F.max("cycle_days").alias("_trip_gap"))
    return _categories(pooled).crossJoin(F.broadcast(trip)).select(
        "level", "code", "cycle_days", F.try_divide(F.col("_trip_gap"), F.when(F.col("cycle_days") != 0, F.col("cycle_days"))).alias("cycle_index")
    )


def category_metrics(pop: DataFrame, items: DataFrame, as_of="2019-06-29", level: str = "ah5_cd", days: int = 365) -> DataFrame:
    """Members, trips, units, sales and ratios per category over the report period."""
    found = category_activity(category_days(pop.filter(in_period(as_of, days)), items, (level,)), as_of, days)
    return _of_level(found, level).drop(*[f"m{m}" for m in MONTHS])


def monthly_reach(pop: DataFrame, items: DataFrame, as_of="2019-06-29", level: str = "ah5_cd", days: int = 365) -> DataFrame:
    """Distinct members per category and calendar month, as columns m1..m12."""
    found = category_activity(category_days(pop.filter(in_period(as_of, days)), items, (level,)), as_of, days)
    return _of_level(found, level).select(level, *[f"m{m}" for m in MONTHS])


def seasonality_index(pop: DataFrame, items: DataFrame, level: str = "ah5_cd") -> DataFrame:
    """``category_seasons`` of one level."""
    return _of_level(category_seasons(category_days(pop, items, (level,))), level)


def purchase_cycle(pop: DataFrame, items: DataFrame, level: str = "ah5_cd") -> DataFrame:
    """``category_cycles`` of one level."""
    return _of_level(category_cycles(category_days(pop, items, (level,))), level)


def bound_and_rescale(df: DataFrame, col: str, lo: float = 0.1, hi: float = 1.5, center: str = "mean", by: str | None = None) -> DataFrame:
    """Clamp ``col`` to [lo, hi] (nulls kept) and divide by the mean (or
    median) of the clamped non-null values, of each value of ``by`` if given."""
    x = F.col(col)
    clamped = F.when(x.isNull(), F.lit(None).cast("double")).when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x.cast("double"))
    out = df.withColumn("clamped", clamped)
    stat = F.avg("clamped") if center == "mean" else F.percentile_approx("clamped", 0.5, 100000)
    c = out.groupBy(*([by] if by else [])).agg(stat.alias("_center"))
    centred = out.join(c, by) if by else out.crossJoin(F.broadcast(c))
    return centred.withColumn("scaled", F.try_divide(F.col("clamped"), F.col("_center"))).drop("_center")


def rescale_by_median(df: DataFrame, col: str, lo: float = 0.05, hi: float = 1.75) -> DataFrame:
    """Variant: divide by the median first, then clamp to [lo, hi]."""
    med = df.agg(F.percentile_approx(col, 0.5, 100000).alias("_med"))
    scaled = df.crossJoin(F.broadcast(med)).withColumn("_s", F.try_divide(F.col(col), F.col("_med")))
    s = F.col("_s")
    return scaled.withColumn(
        "scaled", F.when(s.isNull(), s).when(s < lo, F.lit(lo)).when(s > hi, F.lit(hi)).otherwise(s)
    ).drop("_s", "_med")


# ---------------------------------------------------------------- exclusions


def _normalised_rules(rules: DataFrame) -> DataFrame:
    io = F.upper(F.trim(F.col("include_or_exclude")))
    return rules.select(
        F.upper(F.trim(F.col("category_type"))).alias("_type"),
        F.col("category_cd").cast("bigint").alias("_code"),
        io.alias("_io"),
        "exclusion_type",
        F.array(*[F.col(f"season_month_{m}") for m in MONTHS]).alias("season_months"),
    ).filter(F.col("_io").isin("INCLUDE", "EXCLUDE"))


def _decide(matches: DataFrame, key: str) -> DataFrame:
    """Most specific level decides; any INCLUDE there cancels the exclusion,
    otherwise the smallest exclusion type (then season months) is taken."""
    rank = F.when(F.col("_type") == "ARTICLE", 0).when(F.col("_type") == "AH5", 1).otherwise(2)
    m = matches.withColumn("_rank", rank)
    best_level = m.groupBy(key).agg(F.min("_rank").alias("_best"))
    m = m.join(best_level, key).filter(F.col("_rank") == F.col("_best"))
    has_include = m.groupBy(key).agg(F.max(F.when(F.col("_io") == "INCLUDE", 1).otherwise(0)).alias("_inc"))
    top = first_per_group(m, key, [F.col("exclusion_type").asc_nulls_last(), F.col("season_months").asc()])
    top = top.join(has_include, key)
    excluded = F.col("_inc") == 0
    return top.select(
        key,
        F.col("_type").alias("level"),
        F.when(excluded, 1).otherwise(0).alias("excluded"),
        F.when(excluded, F.col("exclusion_type")).alias("exclusion_type"),
        F.when(excluded, F.col("season_months")).alias("season_months"),
    )


def _rule_keys(*pairs) -> F.Column:
    """One (rule type, numeric code) key per hierarchy level of a row."""
    return F.explode(F.array(*[F.struct(F.lit(t).alias("_type"), F.col(c).try_cast("bigint").alias("_code")) for t, c in pairs]))


def inherit_exclusions(rules: DataFrame, items: DataFrame) -> DataFrame:
    """Exclusion of every current article, inherited from article, fine and
    coarse category rules; the most specific level decides.

    Each article is expanded to one key per level and equi-joined once to
    the broadcast rule table."""
    arts = C.latest_items(items).select("article_nbr", "ah4_cd", "ah5_cd")
    r = F.broadcast(_normalised_rules(rules))
    keys = arts.select("article_nbr", _rule_keys(("ARTICLE", "article_nbr"), ("AH5", "ah5_cd"), ("AH4", "ah4_cd")).alias("_k"))
    keys = keys.select("article_nbr", "_k._type", "_k._code")
    matches = keys.join(r, ["_type", "_code"]).select("article_nbr", "_type", "_io", "exclusion_type", "season_months")
    decided = _decide(matches, "article_nbr")
    out = arts.select("article_nbr").join(decided, "article_nbr", "left")
    return out.select(
        "article_nbr",
        "level",
        F.coalesce("excluded", F.lit(0)).cast("int").alias("excluded"),
        "exclusion_type",
        F.col("season_months").cast("array<bigint>").alias("season_months"),
    )


def category_exclusions(rules: DataFrame, items: DataFrame, level: str = "ah5_cd") -> DataFrame:
    """Exclusion of each category from its own rules and, for fine ones, those
    of their coarse parents (the article level left out)."""
    types = {"ah5_cd": "AH5", "ah4_cd": "AH4"}
    above = ["ah4_cd"] if level == "ah4_cd" else ["ah5_cd", "ah4_cd"]
    cats = C.latest_items(items).select(*above).filter(F.col(level).isNotNull()).distinct()
    r = F.broadcast(_normalised_rules(rules))
    keys = cats.select(level, _rule_keys(*[(types[c], c) for c in above]).alias("_k")).select(level, "_k._type", "_k._code").distinct()
    matches = keys.join(r, ["_type", "_code"]).select(level, "_type", "_io", "exclusion_type", "season_months").distinct()
    decided = _decide(matches, level)
    out = cats.select(level).distinct().join(decided, level, "left")
    return out.select(level, "level", F.coalesce("excluded", F.lit(0)).cast("int").alias("excluded"), "exclusion_type", "season_months")


#: Hierarchy levels that have profiles, with the column that describes a category.
LEVELS = {"article_nbr": "article_desc", "ah5_cd": "ah5_desc", "ah4_cd": "ah4_desc", "brand_name": "brand_name"}


def category_profiles(days: DataFrame, rules: DataFrame, items: DataFrame, levels: Sequence[str] = tuple(LEVELS), as_of="2019-06-29") -> DataFrame:
    """One row per level and category of the current items: report-year
    metrics, monthly reach, rescaled seasonality (12 columns), purchase cycle
    and inherited exclusion.

    ``days`` are the ``category_days`` of these levels, written before.
    Brands have no exclusion here, as ``brand_exclusions`` decides them.
    """
    season = bound_and_rescale(category_seasons(days), "season_index", by="level")
    season = season.groupBy("level", "code").agg(*[F.max(F.when(F.col("month") == m, F.col("scaled"))).alias(f"season_{m}") for m in MONTHS])
    current, names, excluded = C.latest_items(items).withColumn("brand_name", F.upper(F.trim("brand_name"))), None, None
    for level in levels:
        named = current.filter(F.length(level) > 0).groupBy(F.col(level).alias("code")).agg(F.min(LEVELS[level]).alias("description"))
        named = named.select(F.lit(level).alias("level"), "code", "description")
        names = named if names is None else names.unionByName(named)
        if level != "brand_name":
            own = inherit_exclusions(rules, items) if level == "article_nbr" else category_exclusions(rules, items, level)
            own = own.select(F.lit(level).alias("level"), F.col(level).alias("code"), "excluded", "exclusion_type", F.col("season_months").cast("array<bigint>").alias("season_months"))
            excluded = own if excluded is None else excluded.unionByName(own)
    out = names
    # each part has a row a category; written apart, they keep the joined plan small
    for part in (category_activity(days, as_of), season, category_cycles(days), *([] if excluded is None else [excluded])):
        out = out.join(materialize(part), ["level", "code"], "left")
    return out


def brand_exclusions(items: DataFrame, lines: DataFrame, rules: DataFrame, agree_share: float = 0.8, manual: DataFrame | None = None) -> DataFrame:
    """Decide each brand's exclusion from its top category.

    A brand's top category maximises article count x sales share among the
    fine categories of its current articles.  Own brands stay in.  A national
    brand follows its top category's exclusion when at least ``agree_share``
    of its articles carry that same exclusion; otherwise a manual rule
    (``manual``: brand_name, exclusion_type) settles it, and the rest are
    reported for review.
    """
    cur = C.latest_items(items).withColumn("brand_name", F.upper(F.trim("brand_name")))
    cur = cur.filter(F.length("brand_name") > 0)
    excl = inherit_exclusions(rules, items).select("article_nbr", "excluded", "exclusion_type")
    sales = C.distinct_lines(lines).groupBy("article_nbr").agg(F.sum(F.coalesce("extended_prc_amt", F.lit(0.0))).alias("_sales"))
    arts = cur.join(excl, "article_nbr", "left").join(sales, "article_nbr", "left").fillna(0.0, ["_sales"])
    per_cat = arts.groupBy("brand_name", "ah5_cd").agg(F.count(F.lit(1)).alias("_n"), F.sum("_sales").alias("_s"))
    per_cat = per_cat.withColumn("_share", F.try_divide(F.col("_s"), F.sum("_s").over(Window.partitionBy("brand_name"))))
    per_cat = per_cat.withColumn("_score", F.col("_n") * F.coalesce("_share", F.lit(0.0)))
    top = first_per_group(per_cat, "brand_name", [F.col("_score").desc(), F.col("ah5_cd")]).select("brand_name", F.col("ah5_cd").alias("top_ah5"))
    top_excl = category_exclusions(rules, items).select(F.col("ah5_cd").alias("top_ah5"), F.col("exclusion_type").alias("top_exclusion"), F.col("excluded").alias("top_excluded"))
    top = top.join(F.broadcast(top_excl), "top_ah5", "left")
    brand = arts.groupBy("brand_name").agg(
        F.count(F.lit(1)).alias("articles"), F.max(F.when(F.upper(F.trim("brand_type")) == "OWN", 1).otherwise(0)).alias("_own")
    )
    j = arts.join(top, "brand_name")
    agree = j.groupBy("brand_name").agg(
        F.avg(F.when(F.col("exclusion_type").eqNullSafe(F.col("top_exclusion")), 1.0).otherwise(0.0)).alias("agreement")
    )
    out = brand.join(top, "brand_name").join(agree, "brand_name")
    if manual is not None:
        out = out.join(manual.select("brand_name", F.col("exclusion_type").alias("_manual")), "brand_name", "left")
    else:
        out = out.withColumn("_manual", F.lit(None).cast("string"))
    decision = (
        F.when(F.col("_own") == 1, "own_brand")
        .when(F.col("agreement") >= agree_share, "follows_top_category")
        .when(F.col("_manual").isNotNull(), "manual_rule")
        .otherwise("review")
    )
    exclusion = (
        F.when(F.col("_own") == 1, F.lit(None).cast("string"))
        .when(F.col("agreement") >= agree_share, F.col("top_exclusion"))
        .otherwise(F.col("_manual"))
    )
    return out.select(
        "brand_name",
        "articles",
        "top_ah5",
        "agreement",
        decision.alias("decision"),
        exclusion.alias("exclusion_type"),
        F.when(exclusion.isNotNull(), 1).otherwise(0).alias("excluded"),
    )
