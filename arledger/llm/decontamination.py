"""Finding benchmark passages in training documents, with DataFrame functions only.

The benchmark's word windows form a hash set that is sent to every task. A window of 13
words always holds a whole block of 7 if a document is cut into blocks of 7 words, so a first
scan looks up blocks alone, a seventh of the windows. Documents with a known block are then
scanned window by window. Whole windows are compared, word by word: a hit is never a mere
hash collision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arledger.llm.text import ascii_lower
from arledger.session import checkpoint_root

WINDOW_WORDS = 13

#: Digits, a-z and everything beyond ASCII make words; this matches what separates them.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SEPARATORS_ANY_CASE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Tables of more rows than this are joined as Spark sees fit. A window takes about 300 bytes.
BROADCAST_ROWS = 300_000


def words(text: Column) -> Column:
    return F.filter(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), lambda w: w != "")


def word_count(text: Column) -> Column:
    """The number of words, without making them: only the first and last piece can be empty."""
    parts = F.split(F.coalesce(text, F.lit("")), SEPARATORS_ANY_CASE)
    empty = [(F.element_at(parts, i) == "").cast("int") for i in (1, -1)]
    return F.greatest(F.size(parts) - empty[0] - empty[1], F.lit(0)).cast("long")


def windows(words: Column, size: int) -> Column:
    """Every run of `size` words, as arrays, in order."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size))
    return F.transform(starts, lambda i: F.array(*[F.get(words, i + k) for k in range(size)]))


def block_keys(words: Column, size: int, step: int) -> Column:
    """A hash of every run of `size` words that begins at a multiple of `step`."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.floor((F.size(words) - size) / step).cast("int")))
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i * step + k) for k in range(size)]))


def bounded(rows: DataFrame, limit: int) -> DataFrame:
    """`rows`, to be broadcast if there are `limit` or fewer."""
    return F.broadcast(rows) if rows.limit(limit + 1).count() <= limit else rows


def suspects(docs: DataFrame, known: DataFrame, size: int, limit: int) -> DataFrame:
    """key and text_hash of the documents that may hold one of the `known` windows of `size`
    words: those that share a block with one."""
    block = (size + 1) // 2
    blocks = bounded(known.select(F.explode(block_keys(F.col("window"), block, 1)).alias("block")).distinct().checkpoint(), limit)
    # Cut at every separator, an empty piece may come first or last. It shifts the blocks only.
    parts = docs.select("key", "text_hash", F.split(ascii_lower(F.col("text")), SEPARATORS).alias("parts"))
    asked = parts.select("key", "text_hash", F.explode(block_keys(F.col("parts"), block, block)).alias("block"))
    return bounded(asked.join(blocks, "block", "left_semi").select("key", "text_hash").distinct().checkpoint(), 10 * limit)


def benchmark_windows(items: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """window and items (the keys that have it, as text). An item of fewer words is one window;
    an item without words has none. Windows of items without a key count, but name no item."""
    rows = items.select(F.col(f"`{key}`").cast("string").alias("item"), words(F.col(f"`{text}`")).alias("words"))
    rows = rows.where("size(words) > 0")
    each = F.when(F.size("words") < size, F.array("words")).otherwise(windows(F.col("words"), size))
    return rows.select("item", F.explode(each).alias("window")).groupBy("window").agg(F.collect_set("item").alias("items"))


def covered(spans: Column) -> Column:
    """How many places lie in at least one of the sorted spans (first, end)."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto"))

    def add(so_far: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0), span.end - F.greatest(span.first, so_far.upto))
        return F.struct((so_far.n + new).alias("n"), F.greatest(so_far.upto, span.end).alias("upto"))

    return F.aggregate(spans, start, add, lambda s: s.n)


def benchmark_hits(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text", size: int = WINDOW_WORDS, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """key, text_hash, n_words, n_hit, spans and items of every row of `docs`.

    spans are the word ranges (first, end) of found windows, sorted, and n_hit counts the
    words in them; items are the sorted keys, as text, of the items found. Both are empty
    where nothing is found. A null text has no words. Repeated rows stay repeated.
    """
    checkpoint_root(docs.sparkSession)
    known = benchmark_windows(items, item_key, item_text, size).checkpoint()
    sizes = sorted(r[0] for r in known.select(F.size("window")).distinct().collect())  # `size` rows at most
    text_ = F.col(f"`{text}`")
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.xxhash64(text_).alias("text_hash"), text_.alias("text"))
    counted = rows.select("key", "text_hash", word_count(F.col("text")).alias("n_words"))
    hits = rows.select("key", "text_hash", F.lit(None).cast("struct<first:int,end:int>").alias("span"), F.lit(None).cast("array<string>").alias("items")).where("false")
    for n in sizes:
        own = known.where(F.size("window") == n)
        maybe = suspects(rows, own, n, broadcast_rows).toDF("found_key", "found_hash")
        same = (F.col("text_hash") == F.col("found_hash")) & F.col("key").eqNullSafe(F.col("found_key"))
        scanned = rows.join(maybe, same, "left_semi").select("key", "text_hash", words(F.col("text")).alias("words"))
        found = scanned.select("key", "text_hash", F.posexplode(windows(F.col("words"), n)).alias("first", "window")).join(bounded(own, broadcast_rows), "window")
        hits = hits.union(found.select("key", "text_hash", F.struct("first", (F.col("first") + n).alias("end")).alias("span"), "items"))
    spans, keys = "array<struct<first:int,end:int>>", "array<string>"
    # Grouped by document: a group is no larger than the document.
    hits = hits.groupBy("key", "text_hash").agg(F.sort_array(F.collect_set("span")).alias("spans"), F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    a, b = counted.alias("a"), hits.alias("b")
    joined = a.join(b, (F.col("a.text_hash") == F.col("b.text_hash")) & F.col("a.key").eqNullSafe(F.col("b.key")), "left")
    return joined.select(
        F.col("a.key").alias(key), "a.text_hash", "n_words",
        F.coalesce(covered(F.col("spans")), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("spans", F.array().cast(spans)).alias("spans"), F.coalesce("items", F.array().cast(keys)).alias("items"),
    )


def contaminated(n_hit: Column, n_words: Column, least_share: int = 20) -> Column:
    """Whether one word in `least_share` or more is part of a benchmark window."""
    return (n_hit > 0) & (n_hit * least_share >= n_words)


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the words in `spans` and the separators before them."""
    pieces = F.regexp_extract_all(text, F.lit(SEPARATORS_ANY_CASE[:-1] + "*[^" + SEPARATORS_ANY_CASE[1:]), 0)
    kept = F.filter(pieces, lambda _, i: ~F.exists(spans, lambda s: (s.first <= i) & (i < s.end)))
    return F.concat(F.array_join(kept, ""), F.regexp_extract(text, f"({SEPARATORS_ANY_CASE[:-1]}*)$", 1))


def decontaminate(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", remove: str = "documents", least_share: int = 20) -> DataFrame:
    """`docs` without contaminated documents, or, with remove="spans", with those documents'
    texts cut. Other documents and all columns stay as they are."""
    found = benchmark_hits(docs, items, key, text).where(contaminated(F.col("n_hit"), F.col("n_words"), least_share))
    found = found.select(F.col(f"`{key}`").alias("found_key"), F.col("text_hash").alias("found_hash"), "spans").dropDuplicates(["found_key", "found_hash"])
    same = docs[key].eqNullSafe(found.found_key) & (F.xxhash64(docs[text]) == found.found_hash)
    if remove == "documents":
        return docs.join(found, same, "left_anti")
    cut = F.when(found.found_hash.isNotNull(), without_spans(docs[text], found.spans)).otherwise(docs[text])
    return docs.join(found, same, "left").select(*[cut.alias(c) if c == text else docs[c] for c in docs.columns])
