"""Quality rules: counted text rules, then a likelihood ratio of hashed n-grams.

Words and word pairs are hashed into a fixed number of buckets. One multinomial over the buckets is
counted over all documents, another over a bounded sample of the trusted ones. A document is kept if the mean log ratio of
its n-grams, trusted against raw, reaches a fixed threshold. Nothing is drawn at random, so every
document gets the same verdict each time. Texts that are very short or mostly repeat themselves fail
beforehand.

Everything is a column expression. The bucket counts are summed within each task before they are
shuffled, and the table of ratios has one number for each bucket however large the corpus is.

Results on odd input: null text reads as having no words, and texts with fewer than 20 words fail;
equal texts get equal verdicts; without trusted documents every ratio is zero and the counted rules
decide alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.llm.store import read

LEAST_WORDS = 20
REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
BUCKETS = 1 << 14
#: Least mean log ratio of a kept document, in nats for each n-gram.
LEAST_RATIO = -0.1
#: Trusted documents that the trusted multinomial is counted over, at most; a hash of their ids chooses them.
TRUSTED_DOCUMENTS = 50_000
#: Added to every bucket of both multinomials.
SMOOTHING = 1.0

_BLANKS = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The text's words between ASCII white space; an empty array for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), _BLANKS), lambda word: word != "")


def _windows(hashes: Column) -> Column:
    """The hash of every window of words; null for texts shorter than one window."""
    window = lambda start: F.xxhash64(*(F.get(hashes, start + n) for n in range(REPEAT_WINDOW)))
    return F.when(F.size(hashes) >= REPEAT_WINDOW, F.transform(F.sequence(F.lit(0), F.size(hashes) - REPEAT_WINDOW), window))


def _repeated_words(windows: Column) -> Column:
    """Words inside windows that occur at least twice, the first occurrence included.

    Windows are sorted by hash, so copies stand side by side; their starts are then merged from left
    to right, each adding the words that the one before has not covered.
    """
    pairs = F.array_sort(F.transform(windows, lambda window, start: F.struct(window.alias("window"), start.alias("start"))))
    # Each pair with its neighbours, so that copies are told without looking into the array again.
    near = F.arrays_zip(
        pairs.alias("own"),
        F.concat(F.array(F.lit(None).cast("long")), F.transform(pairs, lambda pair: pair["window"])).alias("before"),
        F.slice(F.transform(pairs, lambda pair: pair["window"]), F.lit(2), F.size(windows)).alias("after"),
    )
    copied = F.filter(near, lambda x: F.coalesce((x["own"]["window"] == x["before"]) | (x["own"]["window"] == x["after"]), F.lit(False)))
    return F.aggregate(
        F.array_sort(F.transform(copied, lambda x: x["own"]["start"])),
        F.struct(F.lit(0).alias("words"), F.lit(-REPEAT_WINDOW).alias("last")),
        lambda seen, start: F.struct((seen["words"] + F.least(F.lit(REPEAT_WINDOW), start - seen["last"])).alias("words"), start.alias("last")),
        lambda seen: seen["words"],
    )


def with_counts(docs: DataFrame) -> DataFrame:
    """Add the counted rules' columns and ``hashes``, the hashed words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.withColumn("hashes", F.transform(words(F.col("text")), lambda word: F.xxhash64(word)))
    counted = counted.withColumn("windows", _windows(F.col("hashes")))
    copied = F.size(F.array_distinct("windows")) < F.size("windows")
    counted = counted.withColumns({
        "n_words": F.size("hashes").cast("long"),
        "word_chars": F.length(F.regexp_replace(text, _BLANKS, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]+", ""))).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": F.when(copied, _repeated_words(F.col("windows"))).otherwise(0).cast("long"),
    })
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed).drop("windows")


def buckets(hashes: Column) -> Column:
    """The buckets of all words and word pairs."""
    single = F.transform(hashes, lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))
    pairs = F.transform(hashes, lambda h, i: F.pmod(F.xxhash64(h, F.get(hashes, i + 1)), F.lit(BUCKETS)).cast("int"))
    return F.concat(single, F.slice(pairs, F.lit(1), F.greatest(F.size(hashes) - 1, F.lit(0))))


def log_ratios(docs: DataFrame, trusted: Column) -> Column:
    """The log ratio of each bucket, as an array computed by a scalar subquery over all documents."""
    hashed = docs.select(trusted.cast("long").alias("trusted"), F.transform(words(F.col("text")), lambda word: F.xxhash64(word)).alias("hashes"))
    grams = hashed.select("trusted", F.explode(buckets(F.col("hashes"))).alias("bucket"))
    counts = grams.groupBy("bucket").agg(F.count("*").alias("raw"), F.sum("trusted").alias("trusted"))
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    counts = every.join(counts, "bucket", "left").na.fill(0)
    listed = counts.agg(F.array_sort(F.collect_list(F.struct("bucket", "raw", "trusted"))).alias("all"), F.sum("raw").alias("raws"), F.sum("trusted").alias("trusteds"))
    extra = SMOOTHING * BUCKETS
    ratio = lambda x: F.log((x["trusted"] + SMOOTHING) / (F.col("trusteds") + extra)) - F.log((x["raw"] + SMOOTHING) / (F.col("raws") + extra))
    return listed.select(F.when(F.col("trusteds") > 0, F.transform("all", ratio)).otherwise(F.array_repeat(F.lit(0.0), BUCKETS))).scalar()


def judged(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Add the counted rules, the mean log ratio and the verdict ``kept`` to all documents.

    Returns doc_id, text and the added columns. ``trusted_ids`` holds the doc_id of each trusted document, once.
    Its bounded sample is broadcast, so no text is ever shuffled.
    """
    docs = docs.select("doc_id", "text")
    sample = trusted_ids.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_DOCUMENTS)
    marked = docs.join(F.broadcast(sample.withColumn("trusted", F.lit(True))), "doc_id", "left")
    ratios = log_ratios(marked, F.coalesce("trusted", F.lit(False)))
    counted = with_counts(docs).withColumn("ratios", ratios)
    total = F.aggregate(buckets(F.col("hashes")), F.lit(0.0), lambda sum_, bucket: sum_ + F.get("ratios", bucket))
    scored = counted.withColumn("mean_ratio", total / F.greatest(2 * F.col("n_words") - 1, F.lit(1)))
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("mean_ratio") >= LEAST_RATIO)).drop("hashes", "ratios")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document; the trusted ones are those labelled as good."""
    good = read(spark, folder, "labels").where("quality = 1").select("doc_id").distinct()
    out = judged(read(spark, folder, "documents"), good)
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "mean_ratio")
