"""Benchmark passages inside training documents, found by a positional index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_folder, run_folder
from .text import ascii_lower, if_small, whole_text

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
SLACK = 10


def words_of(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return F.array_remove(F.split(ascii_lower(text), SEPARATORS), "")


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = SLACK) -> DataFrame:
    """Find every run of ``window`` words of ``items`` in whole documents.

    ``items`` has ``item_id`` and ``text``; an item of fewer words is one run.
    Returns one row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside
    any match), ``n_items`` and ``items`` (matching ids, sorted as strings),
    ``contaminated``, and ``n_near``, the number of items that match or of which
    three different rare words stand in the document as far apart as in the item,
    give or take ``slack`` words; two are enough if the documents have no more of
    the item's words. ``version``, a hash of the text, tells rows of one
    ``doc_id`` apart.
    Items without an id are searched too and count as one item, null, listed last.
    Null and empty texts have no words. Rows alike in ``doc_id`` and text get
    equal results; other columns are ignored.

    The documents' tokens are stored once, by position. Counts of the items'
    words over all documents pick the two rarest words of every run and the three
    rarest of every item, and only their postings are fetched. Positions less the word's place in the item
    agree for words of one match, so a run can only lie where two such lists
    meet. Those places are then compared word by word.
    """
    spark = docs.sparkSession
    checkpoint_folder(spark)
    rows = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).withColumn("version", F.xxhash64("text"))
    index_folder = run_folder(spark, "token-positions")
    rows.select("doc_id", "version", F.transform(words_of(F.col("text")), lambda w: F.hash(w)).alias("terms")).withColumn(
        "n_words", F.size("terms").cast("long")
    ).write.parquet(index_folder)
    index = spark.read.parquet(index_folder)

    runs = items.select(F.col("item_id").cast("string").alias("item"), words_of(whole_text()).alias("words")).where("size(words) > 0")
    runs = runs.distinct().withColumn("edition", F.xxhash64("words"))
    anchors = _anchors(index, runs, window)
    places = _places(index, anchors, slack)
    matches = _matches(rows, places, runs, window)
    found = index.select("doc_id", "version", "n_words").join(
        matches.withColumnsRenamed({"doc_id": "of_id", "version": "of_version"}),
        F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("version") == F.col("of_version")), "left",
    )
    return found.select(
        "doc_id", "version", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"), F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
    )


def _postings(index: DataFrame) -> DataFrame:
    return index.select("doc_id", "version", F.posexplode("terms").alias("at", "term"))


def _anchors(index: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """The words to look up: ``term`` at ``place`` of an item, the rarest of each run and of the item.

    ``needed`` of an item's different words must stand together to be near it.
    """
    words = runs.select("item", "edition", F.size("words").alias("size"), F.posexplode("words").alias("place", "word")).select(
        "item", "edition", "size", "place", F.hash("word").alias("term")
    )
    counts = _postings(index).join(if_small(words.select("term").distinct()), "term").groupBy("term").agg(F.count("*").alias("n"))
    ranked = words.join(counts, "term").groupBy("item", "edition", "size").agg(
        F.map_from_entries(F.collect_list(F.struct("place", F.struct("n", "place", "term")))).alias("at")
    )
    length = F.least(F.col("size"), F.lit(window))

    def rarest(start: Column) -> Column:
        run = F.transform(F.sequence(start, start + length - 1), lambda p: F.element_at("at", p))
        # A run with a word that no document has cannot occur.
        return F.when(F.exists(run, lambda w: w.isNull()), F.slice(run, 1, 0)).otherwise(F.slice(F.array_sort(run), 1, 2))

    chosen = F.flatten(F.transform(F.sequence(F.lit(0), F.col("size") - length), rarest))
    known = F.map_values("at")
    terms = F.array_distinct(F.transform(F.array_sort(known), lambda w: w["term"]))
    of_item = F.flatten(F.transform(F.slice(terms, 1, 3), lambda t: F.filter(known, lambda w: w["term"] == t)))
    return ranked.select(
        "item", "edition", "size", F.when(F.size(terms) < 3, 2).otherwise(3).alias("needed"),
        F.explode(F.array_distinct(F.concat(chosen, of_item))).alias("w"),
    ).select("item", "edition", "size", "needed", "w.place", "w.term")


def _places(index: DataFrame, anchors: DataFrame, slack: int) -> DataFrame:
    """Where an item may lie in a document: ``shifts``, and whether it is ``near``."""
    hits = _postings(index).join(if_small(anchors), "term").groupBy("doc_id", "version", "item", "edition", "size", "needed").agg(
        F.array_sort(F.collect_set(F.struct((F.col("at") - F.col("place")).alias("shift"), "place", "term"))).alias("hits")
    )
    next_to = F.slice("hits", F.lit(2), F.greatest(F.size("hits") - 1, F.lit(0)))
    met = F.filter(F.zip_with("hits", next_to, lambda a, b: F.when(a["shift"] == b["shift"], a["shift"])), lambda s: s.isNotNull())
    return hits.select(
        "doc_id", "version", "item", "edition",
        F.array_distinct(F.when(F.col("size") == 1, F.col("hits.shift")).otherwise(met)).alias("shifts"),
        _together(F.col("hits"), F.col("needed"), slack).alias("near"),
    ).where("near or size(shifts) > 0")


def _together(hits: Column, needed: Column, slack: int) -> Column:
    """Whether ``needed`` (2 or 3) different words have shifts within ``slack``.

    Going through the hits by shift, the last one and the last of another word
    are all that a new word has to be compared with.
    """
    none = F.lit(None).cast("int")

    def step(seen: Column, hit: Column) -> Column:
        again = hit["term"].eqNullSafe(seen["term"])
        third = ~again & ~hit["term"].eqNullSafe(seen["other"])
        close = F.when(needed == 2, ~again & (hit["shift"] - seen["shift"] <= slack)).otherwise(third & (hit["shift"] - seen["other_shift"] <= slack))
        return F.struct(
            hit["term"].alias("term"), hit["shift"].alias("shift"), F.when(again, seen["other"]).otherwise(seen["term"]).alias("other"),
            F.when(again, seen["other_shift"]).otherwise(seen["shift"]).alias("other_shift"), (seen["near"] | F.coalesce(close, F.lit(False))).alias("near"),
        )

    start = F.struct(none.alias("term"), none.alias("shift"), none.alias("other"), none.alias("other_shift"), F.lit(False).alias("near"))
    return F.aggregate(hits, start, step, lambda seen: seen["near"])


def _matches(rows: DataFrame, places: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """Compare items and documents word by word at the places found."""
    texts_of = runs.select(F.col("item").alias("of_item"), F.col("edition").alias("of_edition"), "words")
    same = F.col("item").eqNullSafe(F.col("of_item")) & (F.col("edition") == F.col("of_edition"))
    asked = places.join(texts_of, same).groupBy("doc_id", "version").agg(
        F.collect_list(F.struct("item", "words", "shifts")).alias("asked"),
        # In a struct, for the set would leave out a null item.
        F.collect_set(F.when(F.col("near"), F.struct("item"))).alias("near"),
    ).withColumnsRenamed({"doc_id": "of_id", "version": "of_version"}).checkpoint()
    wanted = if_small(asked.select(F.col("of_id").alias("wanted_id"), F.col("of_version").alias("wanted")))
    texts = rows.join(
        wanted, F.col("doc_id").eqNullSafe(F.col("wanted_id")) & (F.col("version") == F.col("wanted")), "left_semi"
    ).dropDuplicates(["doc_id", "version"])
    joined = texts.join(asked, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("version") == F.col("of_version"))).select(
        "doc_id", "version", "asked", "near", words_of(F.col("text")).alias("found")
    )

    def matched(item: Column) -> Column:
        length = F.least(F.size(item["words"]), F.lit(window))

        def starts(shift: Column) -> Column:
            first = F.greatest(F.lit(0), -shift)
            last = F.least(F.size(item["words"]), F.size("found") - shift) - length
            return F.when(last >= first, F.transform(F.filter(
                F.sequence(first, F.greatest(first, last)),
                lambda s: F.slice("found", shift + s + 1, length) == F.slice(item["words"], s + 1, length),
            ), lambda s: shift + s)).otherwise(F.array().cast("array<int>"))

        return F.struct(item["item"].alias("item"), F.flatten(F.transform(
            F.flatten(F.transform(item["shifts"], starts)), lambda s: F.sequence(s, s + length - 1)
        )).alias("covered"))

    checked = joined.select("doc_id", "version", "near", F.filter(F.transform("asked", matched), lambda m: F.size(m["covered"]) > 0).alias("m"))
    return checked.select(
        "doc_id", "version", F.array_sort(F.array_distinct("m.item")).alias("items"),
        F.size(F.array_union("near.item", "m.item")).alias("n_near"),
        F.size(F.array_distinct(F.flatten("m.covered"))).alias("n_hit"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without any run of ``window`` words of ``items``, with all columns."""
    found = find_contamination(docs, items, window).where("contaminated")
    found = if_small(found.select("doc_id", "version").distinct().checkpoint())
    hit = docs["doc_id"].cast("long").eqNullSafe(found["doc_id"]) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == found["version"])
    return docs.join(found, hit, "left_anti")
