"""Find benchmark items inside documents by a prefix-filtered set join.

An item is cut into windows of consecutive words, and a document is
contaminated where a whole window occurs in it.

1. *Shingles.*  Windows and documents are seen as sets of hashed shingles, each
   with its position.  Of the documents, only shingles that some item holds are
   kept, once for equal texts.
2. *Rarity.*  These are counted over the corpus.  A window lies in a document only
   if all its shingles do, so the rarest one alone is its necessary prefix.
3. *Candidates.*  Documents meet windows in an equi-join on that shingle.  Its
   position fixes where the window would start, and the document's length and
   beginning rule out places where it would not fit.
4. *Verification.*  A window occurs where each of its shingles stands at its own
   place.

All of it is built from DataFrame functions.  The tables of windows are stored
first, so Spark broadcasts them only if their measured size allows it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerscreen.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Everything in ASCII but digits and small letters separates words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Words per shingle; windows of fewer words are one shingle.
SHINGLE = 5


def text_words(text: Column) -> Column:
    """The lower-cased words of a text: runs of digits, letters and characters beyond ASCII."""
    plain = F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(plain, BETWEEN_WORDS), "")


def _codes(words: str, size: int) -> Column:
    """Hashes of the runs of ``size`` words in the array column ``words``, in order."""
    parts = ", ".join(f"{words}[at + {place}]" for place in range(size))
    codes = f"transform(sequence(0, size({words}) - {size}), at -> xxhash64({parts}))"
    return F.expr(f"if(size({words}) >= {size}, {codes}, array())")


def item_windows(items: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """The distinct windows (window, n_words, size, codes), and which item holds which (window, item_id)."""
    worded = items.select(F.col("item_id").cast("string").alias("item_id"), text_words(F.col("text")).alias("item")).filter("size(item) > 0")
    starts = F.expr(f"sequence(1, greatest(1, size(item) - {length - 1}))")
    cut = worded.select("item_id", "item", F.explode(starts).alias("start")).select("item_id", F.slice("item", F.col("start"), length).alias("words"))
    cut = cut.withColumn("window", F.unhex(F.md5(F.concat_ws(" ", "words"))))
    held = materialize(cut.groupBy("window", "item_id").agg(F.first("words").alias("words")), "item-windows")
    size = F.least(F.size("words"), F.lit(SHINGLE))
    codes = reduce(lambda rest, k: F.when(F.col("size") == k, _codes("words", k)).otherwise(rest), range(1, SHINGLE), _codes("words", SHINGLE))
    windows = held.groupBy("window").agg(F.first("words").alias("words")).withColumn("size", size)
    return windows.select("window", F.size("words").alias("n_words"), "size", codes.alias("codes")), held.select("window", "item_id")


def _known_shingles(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """(text_key, at, code, n_words): the shingles of each distinct text that some window holds."""
    wanted = materialize(windows.select("size", F.explode("codes").alias("code")).distinct(), "item-shingles")
    found = []
    for size in sorted(row["size"] for row in wanted.select("size").distinct().collect()):
        spread = texts.select("text_key", F.size("words").alias("n_words"), F.posexplode(_codes("words", size)).alias("at", "code"))
        found.append(spread.join(wanted.filter(F.col("size") == size).select("code"), "code"))
    if not found:
        return texts.select("text_key", F.lit(0).alias("at"), F.lit(0).cast("long").alias("code"), F.lit(0).alias("n_words")).limit(0)
    return reduce(DataFrame.unionByName, found).groupBy("text_key", "at", "code").agg(F.first("n_words").alias("n_words"))


def window_matches(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """(text_key, start, n_words, window): every place where a whole window stands; ``texts`` holds text_key and words."""
    windows = materialize(windows, "windows")
    known = materialize(_known_shingles(texts, windows), "known-shingles")
    rarity = known.groupBy("code").agg(F.count("*").alias("seen"))
    places = windows.select("window", "n_words", F.posexplode("codes").alias("place", "code"))
    # A window with a shingle that no text holds occurs nowhere; the inner join and the count leave it out.
    rarest = places.join(rarity, "code").groupBy("window").agg(
        F.min(F.struct("seen", "place", "code")).alias("prefix"), F.first("n_words").alias("length"), F.count("*").alias("held")
    )
    rarest = rarest.join(windows.select("window", "codes"), "window").filter(F.col("held") == F.size("codes"))
    rarest = materialize(rarest.select(F.col("prefix.code").alias("code"), "prefix.place", "window", "length", "codes"), "prefixes")

    start = F.col("at") - F.col("place")
    candidates = known.join(rarest, "code").filter((start >= 0) & (start + F.col("length") <= F.col("n_words")))
    candidates = candidates.select("text_key", start.alias("start"), "length", "window", "codes")
    single = candidates.filter(F.size("codes") == 1)
    several = candidates.filter(F.size("codes") > 1)
    claims = several.select("text_key", "start", "length", "window", F.size("codes").alias("n"), F.posexplode("codes").alias("place", "code"))
    claims = claims.withColumn("at", F.col("start") + F.col("place"))
    verified = claims.join(known.select("text_key", "at", "code"), ["text_key", "at", "code"])
    verified = verified.groupBy("text_key", "start", "window").agg(F.first("length").alias("length"), F.first("n").alias("n"), F.count("*").alias("met"))
    columns = ["text_key", "start", F.col("length").alias("n_words"), "window"]
    return verified.filter("met = n").select(columns).unionByName(single.select(columns))


def benchmark_overlap(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit (words inside a found window), items (ids of the items found, sorted as strings).

    ``items`` holds item_id and text.  A window is ``length`` consecutive words
    of an item; an item of fewer words is one window.  Null texts and texts
    without words hold nothing and are found nowhere.  Equal texts get equal
    results, and rows that repeat a doc_id a row each.  An item without an id
    marks words but is not listed.

    Shingles are compared by 64-bit hashes.  Windows of more than five words
    need several to agree at their places; for shorter ones, a false match is
    expected once in a million such items over 10^13 words.
    """
    worded = docs.select("doc_id", F.unhex(F.md5(F.coalesce(F.col("text").cast("string"), F.lit("")))).alias("text_key"), text_words(F.col("text")).alias("words"))
    windows, held = item_windows(items, length)
    matches = materialize(window_matches(worded.select("text_key", "words"), windows), "matches")

    # A text's matches are bounded by its length.
    in_order = Window.partitionBy("text_key").orderBy("start")
    ends = matches.groupBy("text_key", "start").agg((F.col("start") + F.max("n_words")).alias("end"))
    before = F.coalesce(F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    fresh = ends.select("text_key", F.greatest(F.col("end") - F.greatest("start", before), F.lit(0)).alias("fresh"))
    hit = fresh.groupBy("text_key").agg(F.sum("fresh").alias("n_hit"))
    named = matches.select("text_key", "window").distinct().join(held, "window").groupBy("text_key").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    found = materialize(hit.join(named, "text_key"), "overlaps")
    return worded.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words")).join(found, "text_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )
