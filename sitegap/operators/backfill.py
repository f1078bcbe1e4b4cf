"""Scores of past months, from the listings and rents as they were."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitegap.functions.columns import zip_from_number
from sitegap.operators.changes import MERGED_COLUMNS, listing_history
from sitegap.operators.insights import score_band
from sitegap.operators.markets import indexed_rows, market_partials
from sitegap.operators.places import keep_mask
from sitegap.operators.scoring import attach_rent, score_priced
from sitegap.sources.tables import month_columns

#: Months are counted from year 0, so that those between two are a range of numbers.
FIRST_MONTH, NO_MONTH = 0, 12 * 10_000


def month_number(at: Column) -> Column:
    return F.year(at) * 12 + F.month(at)


def month_ends(rent_wide: DataFrame) -> dict[int, date]:
    """The date in the name of each month column of the rent table, by month number."""
    dates = [date(*map(int, name.removeprefix("rent_").split("_"))) for name in month_columns(rent_wide.columns)]
    return {d.year * 12 + d.month: d for d in dates}


def listing_versions(places: DataFrame, changes: DataFrame) -> DataFrame:
    """Every state of every listing, with the first month it counts in and the first it no longer does.

    A month has the listings as its last change leaves them.  Rows of ``places`` count until the
    listing first changes, and stay for good if it never does."""
    columns = [c for c in MERGED_COLUMNS if c != "business_id"]
    first = changes.groupBy("business_id").agg(F.min("changed_at").alias("changed_at"))
    until = F.coalesce(month_number(F.col("changed_at")), F.lit(NO_MONTH)).alias("until")
    before = places.join(first, "business_id", "left").select("business_id", *columns, F.lit(FIRST_MONTH).alias("since"), until)
    later = listing_history(changes).select(
        "business_id", *columns, month_number(F.col("valid_from")).alias("since"),
        F.coalesce(month_number(F.col("valid_to")), F.lit(NO_MONTH)).alias("until"))
    return before.unionByName(later).where("since < until")


def monthly_partials(versions: DataFrame, months: dict[int, date]) -> DataFrame:
    """Market totals of each run of months in which a market stays the same, from ``period`` to ``last``.

    Listings that share a market, a postal code and a span of months are added up first.  A market's
    spans are then cut where one of them begins or ends, so a market costs one row for each time it
    changes, not one for each month."""
    numbers, dates = zip(*sorted(months.items()))
    months_before = {c: sum((F.col(c) > m).cast("int") for m in numbers) for c in ("since", "until")}
    category, coordinates = keep_mask(versions)
    counted = versions.where(category & coordinates).withColumns(months_before).where("since < until")
    spans = market_partials(indexed_rows(counted, keep=("since", "until")), ("since", "until"))
    market = Window.partitionBy("cell_id", "cuisine_type")
    turns = F.array_sort(F.array_union(*[F.collect_set(c).over(market) for c in ("since", "until")]))
    cut = spans.withColumn("turns", turns).withColumn(
        "turns", F.filter("turns", lambda t: t.between(F.col("since"), F.col("until"))))
    turn = F.explode(F.sequence(F.lit(1), F.size("turns") - 1)).alias("turn")
    period, last = (F.get(F.array(*map(F.lit, dates)), at) for at in (
        F.get("turns", F.col("turn") - 1), F.get("turns", F.col("turn")) - 1))
    return cut.select("*", turn).select("*", period.alias("period"), last.alias("last")).drop("since", "until", "turns", "turn")


def monthly_rents(rent_wide: DataFrame, months: dict[int, date]) -> DataFrame:
    """For each postal code a map (``rent_index``) from the given months to its mean positive rent."""
    entries = [F.struct(F.lit(d).alias("period"), F.col(f"rent_{d:%Y_%m_%d}").cast("double").alias("rent"))
               for d in months.values()]
    return (rent_wide.select(zip_from_number(F.col("region_name")).alias("zip_code"), F.inline(F.array(*entries)))
            .where("zip_code is not null and rent > 0 and not isnan(rent)")
            .groupBy("zip_code", "period").agg(F.avg("rent").alias("rent"))
            .groupBy("zip_code").agg(F.map_from_entries(F.collect_list(F.struct("period", "rent"))).alias("rent_index")))


def score_months(markets: DataFrame, rents: DataFrame, months: dict[int, date]) -> DataFrame:
    """The scores of each month, from the markets of :func:`monthly_partials` and :func:`monthly_rents`.

    Rents are joined before a market is spread over its months, so no row of a single month is shuffled."""
    priced = attach_rent(markets, rents)
    inside = F.filter(F.array(*map(F.lit, sorted(months.values()))), lambda d: d.between(F.col("period"), F.col("last")))
    monthly = F.transform(inside, lambda d: F.struct(d.alias("period"), F.try_element_at("rent_index", d).alias("rent_index")))
    others = [c for c in priced.columns if c not in ("period", "last", "rent_index")]
    return score_priced(priced.select(*others, F.inline(monthly)), by=("period",))


def backtest_scores(monthly: DataFrame, months: int = 12) -> DataFrame:
    """What became of the markets of each score band ``months`` months later.

    ``monthly`` is a stored table of monthly scores.  A month takes part when that later month is
    scored, too; a market without a row there has no competitors and no reviews left."""
    scored = monthly.select("period", month_number(F.col("period")).alias("month"), "cell_id", "cuisine_type",
                            score_band(F.col("void_score")).alias("band"), "competitor_count",
                            F.coalesce("total_reviews", F.lit(0)).alias("total_reviews"))
    # A market has one row a month, so the frame holds that of the later month or nothing.
    then = Window.partitionBy("cell_id", "cuisine_type").orderBy("month").rangeBetween(months, months)
    followed = scored.select("*", *[F.sum(c).over(then).alias(f"later_{c}") for c in ("competitor_count", "total_reviews")])
    bands = followed.groupBy("period", "month", "band").agg(
        F.count(F.lit(1)).alias("markets"), F.count("later_competitor_count").alias("surviving"),
        F.sum("competitor_count").alias("competitors_before"),
        F.coalesce(F.sum("later_competitor_count"), F.lit(0)).alias("competitors_after"),
        F.sum("total_reviews").alias("reviews_before"),
        F.coalesce(F.sum("later_total_reviews"), F.lit(0)).alias("reviews_after"))
    return bands.join(scored.select((F.col("month") - months).alias("month")).distinct(), "month", "left_semi").drop("month")
