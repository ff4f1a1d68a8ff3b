"""Companies beside the others of their industry: likely industries and valuations of close peers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerscreen.functions.cleaning import is_blank
from peerscreen.functions.payloads import text_value
from peerscreen.operators.groups import values_below
from peerscreen.session import materialize

# Words that listings and payloads use for an industry or sector they don't know.
PLACEHOLDERS = ("Unknown", "Unclassified", "Pending")

# Different company sizes of an industry that one task compares.
SIZES_PER_BLOCK = 10_000


def _known(name: str) -> Column:
    """The column's text, or null if it names nothing."""
    return F.when(~is_blank(F.col(name)) & ~F.col(name).isin(*PLACEHOLDERS), F.col(name))


def complete_industries(listing: DataFrame, snapshot: DataFrame) -> DataFrame:
    """``listing`` with missing industries filled in from payloads; ``source`` says where each comes from.

    A sector's usual industry is the one under which most of its tickers are
    listed, the smallest name on ties.  It replaces an industry that is null,
    blank or a placeholder.  Where the sector is missing too or has no usual
    industry, the result is null.
    """
    sectors = snapshot.where("valid").join(listing.select("ticker").distinct(), "ticker", "left_semi")
    sectors = sectors.select("ticker", text_value(F.col("info_json"), "sector").alias("sector"))
    sectors = materialize(sectors.select("ticker", _known("sector").alias("sector")).where("sector is not null"), "sectors")
    listed = listing.select("ticker", _known("industry").alias("usual")).where("usual is not null").distinct()
    counted = listed.join(sectors, "ticker").groupBy("sector", "usual").agg(F.count("*").alias("n"))
    usual = counted.groupBy("sector").agg(F.min(F.struct(-F.col("n"), "usual")).alias("best")).select("sector", "best.usual")
    rows = listing.withColumn("own", _known("industry")).join(sectors.join(usual, "sector").select("ticker", "usual"), "ticker", "left")
    source = F.when(F.col("own").isNotNull(), "listing").when(F.col("usual").isNotNull(), "sector").otherwise("none")
    return rows.select(
        "file_name", "line_no", "ticker", "company_name", "listing_code", F.coalesce("own", "usual").alias("industry"), source.alias("source")
    )


def _closest_in_size(companies: DataFrame, k: int) -> DataFrame:
    """(industry, market_cap, closest): for each size in an industry, its ``k`` + 1 closest companies, itself included.

    Companies of equal size are first cut to the ``k`` + 1 that can matter.
    The sizes of an industry are then numbered and compared in blocks, each with
    the ``k`` sizes on either side of it, so a large industry is spread over tasks.
    """
    same_size = Window.partitionBy("industry", "market_cap").orderBy("ticker")
    first = companies.withColumn("place", F.row_number().over(same_size)).where(F.col("place") <= F.lit(k + 1))
    sizes = first.groupBy("industry", "market_cap").agg(F.collect_list(F.struct("ticker", "pe")).alias("members"))
    sizes = materialize(sizes, "company-sizes")
    numbered = values_below(sizes.select("industry", F.col("market_cap").alias("value")), ("industry",))
    numbered = sizes.join(numbered.select("industry", F.col("value").alias("market_cap"), "below"), ["industry", "market_cap"])

    def block(shift: int) -> Column:
        return F.floor((F.col("below") + shift) / SIZES_PER_BLOCK)

    # A size near the edge of its block is also a neighbour in the next one.
    spread = numbered.withColumn("own", block(0)).withColumn("block", F.explode(F.array_distinct(F.array(block(-k), block(0), block(k)))))
    around = Window.partitionBy("industry", "block").orderBy("market_cap").rowsBetween(-k, k)
    near = spread.withColumn("near", F.collect_list(F.struct("market_cap", "members")).over(around)).where("own = block")
    size = F.col("market_cap")

    def ratios(other: Column) -> Column:
        ratio = F.greatest(size, other["market_cap"]) / F.least(size, other["market_cap"])
        return F.transform(other["members"], lambda m: F.struct(ratio.alias("ratio"), m["ticker"].alias("ticker"), m["pe"].alias("pe")))

    closest = F.slice(F.array_sort(F.flatten(F.transform("near", ratios))), 1, k + 1)
    return near.select("industry", "market_cap", closest.alias("closest"))


def peer_valuation(metrics: DataFrame, k: int = 10) -> DataFrame:
    """Each company's P/E against the median of the ``k`` companies of its industry closest to it in size.

    Size is the market value, and closeness its ratio; the smaller ticker wins
    ties.  Companies without a P/E, an industry or a positive market value are
    left out.  Repeated listing rows count once.
    """
    usable = metrics.where("pe is not null and industry is not null and market_cap > 0")
    companies = materialize(usable.groupBy("ticker", "industry").agg(F.max("pe").alias("pe"), F.max("market_cap").alias("market_cap")), "companies")
    both = companies.join(_closest_in_size(companies, k), ["industry", "market_cap"])
    others = F.slice(F.filter("closest", lambda c: c["ticker"] != F.col("ticker")), 1, k)
    both = both.withColumn("values", F.array_sort(F.transform(others, lambda c: c["pe"]))).withColumn("peers", F.size("values").cast("long"))

    def value(place: Column) -> Column:
        return F.try_element_at("values", place.cast("int"))

    middle = (value(F.floor((F.col("peers") + 1) / 2)) + value(F.floor(F.col("peers") / 2) + 1)) / 2
    both = both.withColumn("peer_pe", F.when(F.col("peers") > 0, middle))
    return both.select("ticker", "industry", "pe", "market_cap", "peers", "peer_pe", (F.col("pe") / F.col("peer_pe")).alias("pe_to_peers"))
