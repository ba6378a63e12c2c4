"""An exact edit-distance join that uses symmetric deletion to avoid a cross join of texts and names.

Two strings within two edits share a variant that each produces by deleting at most two characters, so an equi-join
on those variants finds every match, at any string length. Only each variant's hash is computed, in constant time.

A string explodes into a hundred variants or more, which Spark's size estimates do not account for. Strings are
therefore repartitioned across all cores before the explode, and variants are never broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerlake.operators.execution import repartition_across_cores
from brokerlake.operators.joins import lookup

MAX_EDIT_DISTANCE = 2


def fuzzy_match_names(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Return each distinct `text` within two edits of a `name`, with that name's `id` and the edit `distance`.

    `names` has one row per id. The closest name is selected, with ties broken by lowest id.
    """
    return (
        lookup(
            find_candidate_pairs(texts, names),
            names.select("name", "id"),
            "id",
            "inner",
        )
        .withColumn("distance", F.levenshtein("text", "name"))
        .groupBy("text")
        .agg(F.min(F.struct("distance", "id")).alias("nearest"))
        .select("text", "nearest.id", "nearest.distance")
        .filter(F.col("distance") <= MAX_EDIT_DISTANCE)
    )


def find_candidate_pairs(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Return candidate pairs of `text` and name `id`, which include each text's closest name within two edits.

    Names of equal length that produce the same variant by deleting the same positions differ only at those
    positions. The edits that turn one of them into a text work for all, so only the lowest id is kept. This bounds
    a text's candidate count by its length, regardless of how many names are similar.
    """
    name_variants = _generate_deletion_variants(
        _filter_by_similar_length(names.select("name", "id"), "name", texts, "text"),
        "name",
    )
    min_ids = name_variants.groupBy("form", "first_cut", "second_cut", "length").agg(
        F.min("id").alias("id")
    )
    keyed_texts = texts.select("text", F.xxhash64("text").alias("text_key"))
    text_variants = _generate_deletion_variants(
        _filter_by_similar_length(keyed_texts, "text", names, "name"), "text"
    )
    pairs = (
        text_variants.join(min_ids.hint("merge"), "form")
        .select("text_key", "id")
        .distinct()
    )
    return pairs.join(keyed_texts, "text_key").select("text", "id")


def _filter_by_similar_length(
    df: DataFrame, column: str, other_df: DataFrame, other_column: str
) -> DataFrame:
    """Add `length` and keep the strings whose length is within `MAX_EDIT_DISTANCE` of one in `other_df`.

    This avoids generating variants for very long values, such as pasted paragraphs.
    """
    lengths = other_df.select(F.length(other_column).alias("length")).distinct()
    allowed_lengths = lengths.select(
        F.explode(
            F.sequence(
                lengths.length - MAX_EDIT_DISTANCE, lengths.length + MAX_EDIT_DISTANCE
            )
        )
    )
    return lookup(
        df.withColumn("length", F.length(column)),
        allowed_lengths.toDF("length"),
        "length",
        "left_semi",
    )


def _generate_deletion_variants(df: DataFrame, column: str) -> DataFrame:
    """Return one row per way of deleting up to two characters, with the variant's hash in `form`.

    A deletion position equal to the string's length deletes nothing.

    A variant's hash is the XOR of the hashes of its (character, position) pairs. Characters before, between and
    after the deletions shift by 0, 1 and 2 positions, so three prefix XOR arrays give every variant's hash.
    """
    length = F.col("length")
    first_pos = F.col("first_cut")
    second_pos = F.col("second_cut")

    def prefix_xors(shift: int) -> Column:
        hashes = F.transform(
            F.slice(F.split(column, ""), 1, length),
            lambda char, pos: F.xxhash64(char, pos - shift),
        )
        return F.aggregate(
            hashes,
            F.array(F.lit(0).cast("long")),
            lambda acc, char_hash: F.array_append(
                acc, F.element_at(acc, -1).bitwiseXOR(char_hash)
            ),
        )

    def range_xor(shift: int, start: Column, stop: Column) -> Column:
        return F.get(f"moved_{shift}", F.least(start, length)).bitwiseXOR(
            F.get(f"moved_{shift}", stop)
        )

    variant_hash = (
        range_xor(0, F.lit(0), first_pos)
        .bitwiseXOR(range_xor(1, first_pos + 1, second_pos))
        .bitwiseXOR(range_xor(2, second_pos + 1, length))
    )
    return (
        repartition_across_cores(df, column)
        .withColumns(
            {
                f"moved_{shift}": prefix_xors(shift)
                for shift in range(MAX_EDIT_DISTANCE + 1)
            }
        )
        .withColumn("first_cut", F.explode(F.sequence(F.lit(0), length)))
        .withColumn(
            "second_cut", F.explode(F.sequence(F.least(first_pos + 1, length), length))
        )
        .withColumn("form", variant_hash)
    )
