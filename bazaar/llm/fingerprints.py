"""Document fingerprints that can be added and subtracted.

A text is a multiset of paragraphs. Each paragraph is hashed to a wide
vector of whole numbers, and a text's fingerprint is their sum. So the order
of paragraphs doesn't matter, and a paragraph put in or taken out is one
vector added or subtracted.

The vector has three parts: the number of word pairs, eight hashes of the
whole paragraph, summed modulo 2 ** 32, and 64 tallies, two to a component. Each pair of neighbouring
words adds to about half of the tallies, as the bits of its hash say.
The first parts tell whether two texts are equal; the angle between the
tallies tells how much they have in common.

Everything here is built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.operators.ranking import global_position
from bazaar.session import run_folder

HASHES = 8
TALLIES = 32  # components, each with one tally in its lower and one in its upper half
LOW_BITS = 0x0000000100000001
LOWER_HALF = 0xFFFFFFFF


def _pair_hashes(paragraph: Column) -> Column:
    """A hash of each word and the one before it; the first and the last word also pair with nothing."""
    words = F.split(paragraph, " ")
    return F.zip_with(words, F.concat(F.array(F.lit("")), words), lambda word, before: F.xxhash64(word, before))


def _reduced(vector: Column) -> Column:
    """The vector with its hashes modulo 2 ** 32."""
    return F.transform(vector, lambda x, at: F.when(at.between(1, HASHES), x.bitwiseAND(F.lit(LOWER_HALF))).otherwise(x))


def fingerprint_texts(rows: DataFrame, keys: Sequence[str], parts: Column, names: Sequence[str]) -> DataFrame:
    """``keys`` and one vector for each of ``names``, summed over the paragraphs of the row's ``parts``.

    ``parts`` is an array of (text, 0 or 1 for each name): whether the text belongs to that vector. ``keys``
    must tell rows apart.
    """
    placed = rows.select(*keys, F.explode(parts).alias("__part"))
    lines = placed.select(*keys, *[F.col(f"__part.{n}").alias(n) for n in names], F.explode(F.split("__part.text", "\n")).alias("__line"))
    hashes = {f"__hash{i}": F.shiftrightunsigned(F.xxhash64(F.lit(i), "__line"), 32) for i in range(HASHES)}
    hashed = lines.withColumns({**hashes, "__pairs": _pair_hashes(F.col("__line"))})
    pairs = hashed.select(*keys, *names, *hashes, F.posexplode("__pairs").alias("__at", "__pair"))
    once = [F.when(F.col("__at") == 0, F.col(h)).otherwise(0) for h in hashes]
    tallies = [F.shiftrightunsigned("__pair", i).bitwiseAND(F.lit(LOW_BITS)) for i in range(TALLIES)]
    components = [F.lit(1).cast("long"), *once, *tallies]
    sums = [F.sum(F.when(F.col(n) == 1, c).otherwise(0)).alias(f"__{n}{i}") for n in names for i, c in enumerate(components)]
    return pairs.groupBy(*keys).agg(*sums).select(
        *keys, *[_reduced(F.array(*[F.col(f"__{n}{i}") for i in range(len(components))])).alias(n) for n in names]
    )


def with_added(vector: Column, other: Column) -> Column:
    """The fingerprint after the paragraphs of another are put in."""
    return _reduced(F.zip_with(vector, other, lambda a, b: a + b))


def with_removed(vector: Column, other: Column) -> Column:
    """The fingerprint after the paragraphs of another are taken out."""
    return _reduced(F.zip_with(vector, other, lambda a, b: a - b))


def as_text(vector: Column) -> Column:
    """The components in hexadecimal, joined by points."""
    return F.array_join(F.transform(vector, F.hex), ".")


def _product(one: Column, other: Column) -> Column:
    """The inner product of the tallies, each less what chance gives it."""

    def centred(packed: Column, pairs: Column) -> tuple[Column, Column]:
        halves = packed.bitwiseAND(F.lit(LOWER_HALF)), F.shiftrightunsigned(packed, 32)
        return tuple((2 * h - pairs).cast("double") for h in halves)

    def both(a: Column, b: Column) -> Column:
        (a_low, a_high), (b_low, b_high) = centred(a, one[0]), centred(b, other[0])
        return a_low * b_low + a_high * b_high

    first = HASHES + 2
    terms = F.zip_with(F.slice(one, first, TALLIES), F.slice(other, first, TALLIES), both)
    return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)


def likeness(one: Column, other: Column) -> Column:
    """How much two texts have in common, 0 to 1: the cosine over their word pairs, within about 0.12."""
    scale = F.sqrt(_product(one, one) * _product(other, other))
    cosine = F.when(scale > 0, _product(one, other) / scale).otherwise(0.0)
    return F.when(one == other, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))


def _neighbours(texts: DataFrame) -> DataFrame:
    """``key, other``, and ``before_``key, other, id and n_chars: each document and the one before it, in a ring."""
    narrow = texts.groupBy("key", "other").agg(F.first("id").alias("id"), F.first("n_chars").alias("n_chars"))
    placed = global_position(narrow, [F.col("id").asc_nulls_last(), F.col("key"), F.col("other")]).checkpoint()
    ring = F.pmod(F.col("position") + 1, F.lit(max(placed.count(), 1)))
    before = placed.select(ring.alias("position"), *[F.col(c).alias(f"before_{c}") for c in ("key", "other", "id", "n_chars")])
    return placed.select("position", "key", "other").join(before, "position").drop("position")


def edit_report(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of each text before and after an edit, and how alike they are.

    The edit puts the beginning of the next document, by ``doc_id``, in place
    of the last quarter of the characters; the last document takes the first
    one's. Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``, one row per document.

    A null text is empty, and null ids come last. Documents that share an id
    follow each other in a fixed order; repeated rows count as one document
    and are returned as often as they occur. A document alone is its own next.
    """
    spark = documents.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    named = documents.select(F.col(doc_id).alias("id"), body.alias("text"))
    keys = {"key": F.xxhash64("id", "text"), "other": F.xxhash64("text", "id")}
    links = _neighbours(named.select("id", F.length("text").alias("n_chars"), *[k.alias(n) for n, k in keys.items()]))

    # Both joins read the texts by the same columns, so Spark shuffles them once.
    texts = named.select(*[k.alias(n) for n, k in keys.items()], F.monotonically_increasing_id().alias("row"), "text")
    kept_part = F.struct("row", F.expr("substring(text, 1, before_n_chars div 4)").alias("text"))
    heads = (
        texts.join(links, ["key", "other"])
        .select(
            F.col("before_key").alias("key"), F.col("before_other").alias("other"), "before_id", "before_n_chars",
            F.col("key").alias("next_key"), F.col("other").alias("next_other"), kept_part.alias("head"),
        )
        .groupBy("key", "other", "before_id", "before_n_chars", "next_key", "next_other")
        .agg(F.min("head").alias("head"))
    )
    kept = F.expr("substring(text, 1, before_n_chars - before_n_chars div 4)")
    joined = texts.join(heads, ["key", "other"]).withColumns({"kept": kept, "edited": F.concat(kept, "head.text")})
    split = joined.withColumn("cut", F.length("kept") - F.length(F.substring_index("kept", "\n", -1)))

    def part(column: str | None, own: int, edited: int) -> Column:
        piece = F.expr(f"substring({column}, cut + 1)" if column else "substring(kept, 1, cut - 1)")
        return F.struct(piece.alias("text"), F.lit(own).alias("own"), F.lit(edited).alias("changed"))

    changed = [part("text", 1, 0), part("edited", 0, 1)]
    parts = F.when(F.col("cut") > 0, F.array(part(None, 1, 1), *changed)).otherwise(F.array(*changed))
    ready = split.select(
        "row", "key", "other", F.col("before_id").alias("id"), F.col("before_n_chars").alias("n_chars"), "next_key", "next_other",
        F.unhex(F.sha2(F.col("edited").cast("binary"), 256)).alias("digest"), parts.alias("parts"),
    )
    columns = [c for c in ready.columns if c != "parts"]
    path = run_folder(spark, "fingerprints")
    fingerprint_texts(ready, columns, F.col("parts"), ["own", "changed"]).write.parquet(path)

    found = spark.read.parquet(path)
    following = found.groupBy(F.col("key").alias("next_key"), F.col("other").alias("next_other")).agg(F.max("own").alias("next"))
    return found.join(following, ["next_key", "next_other"]).select(
        F.col("id").alias("doc_id"), F.col("n_chars").cast("long").alias("n_chars"), F.lower(F.hex("digest")).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"), as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"),
    )
