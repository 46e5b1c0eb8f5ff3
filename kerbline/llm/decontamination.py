"""Finding benchmark text in training documents by winnowing, with built-in functions only.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every k-gram of words and keeps the least
hash of each stretch of consecutive ones as a *fingerprint*. The choice depends only on the words of
the stretch, so every occurrence of a benchmark window has that window's fingerprint at the same
offset. Only fingerprints are joined. Each hit is extended to a whole window, which is compared word
for word.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.corpus import (
    KEY,
    ascii_lower,
    filter_by_key,
    select_keyed_text,
    or_empty,
    materialize,
)
from kerbline.operators.skew import lookup_join

# Every ASCII character but letters and digits.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A stamp is a k-gram's hash with its position in the low bits, so a minimum yields both.
_POSITION_BITS = 30


def benchmark_overlap(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Per row of ``documents``, the words that it shares with ``benchmark`` (item_id, text).

    A window is ``window`` consecutive words of an item, or all words of a shorter item. A-Z are
    lower-cased, and ASCII characters other than letters and digits separate words.

    Gives ``doc_id``, ``n_words``, the word ranges at which windows occur as ``hits``, the number of
    words in them as ``n_hit``, the sorted ``item_ids`` and ``contaminated``. Null texts have no
    words, and an item without an id hits but is not listed. Rows whose ids are null or repeat are
    judged by their own text. Other columns are ignored, and either table may be empty.
    """
    windows = _benchmark_windows(benchmark, window)
    found = _find_window_matches(documents, windows, window)
    hits = found.filter(F.col("digest").isNotNull())
    spans = hits.groupBy(*KEY).agg(F.sort_array(F.collect_set("span")).alias("hits"))
    owners = windows.select("digest", "item_id").distinct()
    items = (
        lookup_join(hits.select(*KEY, "digest"), owners, ["digest"])
        .groupBy(*KEY)
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    rows = (
        found.filter("first")
        .join(spans, list(KEY), "left")
        .join(items, list(KEY), "left")
    )
    ranges = F.coalesce("hits", F.array())
    return rows.select(
        "doc_id",
        "n_words",
        ranges.alias("hits"),
        _count_covered_words(ranges).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        (F.size(ranges) > 0).alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """The rows in which ``benchmark_overlap`` finds nothing, with all their columns."""
    found = _find_window_matches(
        documents, _benchmark_windows(benchmark, window), window
    )
    return filter_by_key(
        documents, found.filter(F.col("digest").isNotNull()), "left_anti"
    )


def _words(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(text), _SEPARATORS), "")


def _map_sliding_windows(
    items: Column, width: int, summarise: Callable[..., Column]
) -> Column:
    """``summarise`` of the position, from 0, and the items of each run of ``width`` items."""
    last = F.size(items) - width
    runs = F.transform(
        F.sequence(F.lit(0), last),
        lambda at: summarise(at, *(items[at + step] for step in range(width))),
    )
    return F.when(last >= 0, runs).otherwise(F.array())


def _kgram_hashes(words: Column, stretch: int) -> Column:
    """The stamps of the k-grams by which shared stretches are found; k is half a stretch."""

    def stamp(at: Column, *gram: Column) -> Column:
        return F.shiftleft(F.xxhash64(F.lit(stretch), *gram), _POSITION_BITS) + at

    return _map_sliding_windows(words, (stretch + 1) // 2, stamp)


def _winnow(stamps: Column, stretch: int) -> Column:
    """The least stamp within each stretch."""
    grams = stretch // 2 + 1
    return (
        _map_sliding_windows(stamps, grams, lambda _, *run: F.least(*run))
        if grams > 1
        else stamps
    )


def _unpack_kgram_hash(stamp: Column) -> tuple[Column, Column]:
    """A stamp's fingerprint and position."""
    position = stamp.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
    return F.shiftright(stamp, _POSITION_BITS), position


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Each window's ``phrase``, with its fingerprint and that fingerprint's ``offset`` in it.

    A shorter item is winnowed over a ``stretch`` of its first 1, 2, 4, 8... words, so documents
    need fingerprints for a few stretches only.
    """
    if window < 1:
        raise ValueError("A window needs a word.")
    items = benchmark.select("item_id", _words(or_empty("text")).alias("words"))
    whole = _map_sliding_windows(
        F.col("words"), window, lambda _, *words: F.array(*words)
    )
    each = F.explode(
        F.when(F.size("words") < window, F.array("words")).otherwise(whole)
    )
    windows = items.select("item_id", each.alias("words")).filter(F.size("words") > 0)
    stretches = sorted(
        {window, *(1 << bit for bit in range(window.bit_length()))}, reverse=True
    )

    def for_longest_stretch(value: Callable[[int], Column]) -> Column:
        return F.coalesce(*(F.when(F.size("words") >= n, value(n)) for n in stretches))

    least = for_longest_stretch(
        lambda n: F.array_min(_kgram_hashes(F.slice("words", 1, n), n))
    )
    fingerprint, offset = _unpack_kgram_hash(least)
    phrase = F.array_join("words", " ")
    return materialize(
        windows.select(
            "item_id",
            for_longest_stretch(F.lit).alias("stretch"),
            fingerprint.alias("fingerprint"),
            offset.alias("offset"),
            F.size("words").alias("length"),
            phrase.alias("phrase"),
            F.unhex(F.sha2(phrase, 256)).alias("digest"),
        )
    )


def _fingerprint_documents(
    documents: DataFrame, stretches: Sequence[int], window: int
) -> DataFrame:
    """A row per fingerprint, with the words ``around`` it; one with nulls if a text has none."""
    texts = select_keyed_text(documents).select(
        "doc_id", *KEY, _words(F.col("text")).alias("words")
    )
    stamped = texts.withColumns(
        {f"stamps_{n}": _kgram_hashes(F.col("words"), n) for n in stretches}
    )
    minima = (_winnow(F.col(f"stamps_{n}"), n) for n in stretches)
    winnowed = stamped.withColumn("chosen", F.array_distinct(F.concat(*minima)))
    fingerprint, at = _unpack_kgram_hash(F.col("stamp"))
    origin = F.greatest(at - window + 1, F.lit(0))
    return winnowed.select(
        "*", F.posexplode_outer("chosen").alias("number", "stamp")
    ).select(
        "doc_id",
        *KEY,
        F.size("words").cast("long").alias("n_words"),
        (F.coalesce("number", F.lit(0)) == 0).alias("first"),
        fingerprint.alias("fingerprint"),
        at.alias("at"),
        origin.alias("origin"),
        F.slice("words", origin + 1, 2 * window - 1).alias("around"),
    )


def _find_window_matches(
    documents: DataFrame, windows: DataFrame, window: int
) -> DataFrame:
    """The ``span`` and ``digest`` of each window that occurs, from one pass over the texts.

    Every input row also yields exactly one row marked ``first``, whose digest may be null.
    """
    stretches = sorted(
        row.stretch for row in windows.select("stretch").distinct().collect()
    )
    # However many windows share a fingerprint, there are few ways to lay one around it.
    index = windows.groupBy("fingerprint").agg(
        F.collect_set(F.struct("offset", "length")).alias("layouts")
    )
    fingerprints = _fingerprint_documents(documents, stretches or [window], window)
    start = F.col("at") - F.col("layout.offset")
    words = F.slice("around", start - F.col("origin") + 1, F.col("layout.length"))
    end = F.least(start + F.col("layout.length"), F.col("n_words"))
    extended = (
        lookup_join(fingerprints, index, ["fingerprint"], "left")
        .filter(F.col("first") | F.col("layouts").isNotNull())
        .select("*", F.posexplode_outer("layouts").alias("number", "layout"))
        .select(
            "doc_id",
            *KEY,
            "n_words",
            (F.col("first") & (F.coalesce("number", F.lit(0)) == 0)).alias("first"),
            F.struct(start.cast("long").alias("start"), end.alias("end")).alias("span"),
            F.when(start >= 0, F.array_join(words, " ")).alias("phrase"),
        )
    )
    phrases = windows.select("phrase", "digest").distinct()
    checked = lookup_join(materialize(extended), phrases, ["phrase"], "left").drop(
        "phrase"
    )
    return materialize(checked.filter(F.col("first") | F.col("digest").isNotNull()))


def _count_covered_words(ranges: Column) -> Column:
    """How many words lie in at least one of the sorted ranges."""

    def tally(words: Column, reach: Column) -> Column:
        return F.struct(
            words.cast("long").alias("words"), reach.cast("long").alias("reach")
        )

    def add(seen: Column, span: Column) -> Column:
        reach = F.greatest(seen["reach"], span["end"])
        return tally(
            seen["words"] + reach - F.greatest(seen["reach"], span["start"]), reach
        )

    return F.aggregate(ranges, tally(F.lit(0), F.lit(0)), add)["words"]
