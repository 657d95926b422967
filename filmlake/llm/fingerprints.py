"""Lempel-Ziv phrase fingerprints, which approximate compression-based text similarity.

Texts are parsed as in LZ78: each phrase is the shortest continuation not yet in the dictionary. A
fingerprint is a bottom-k MinHash sketch of the phrase set, so two fingerprints estimate the Jaccard
similarity of their sets (Raff and Nicholas, 2017). No word tokenization is required.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from xxhash import xxh3_128_digest, xxh32_intdigest

from filmlake.llm.corpus import (
    or_empty,
    find_range_index,
    select_texts,
    configure_arrow_batch_size,
)

FINGERPRINT_SIZE = 128


def parse_phrases(text: str) -> set[str]:
    """Return the LZ78 phrase dictionary of the whole text."""
    dictionary, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = ""
    return dictionary


def compute_fingerprint(text: str, size: int = FINGERPRINT_SIZE) -> np.ndarray:
    """Return the ``size`` smallest distinct hashes of the text's phrases, in ascending order."""
    phrases = parse_phrases(text)
    hashes = np.fromiter(map(xxh32_intdigest, phrases), np.uint32, len(phrases)).view(
        np.int32
    )
    hashes.sort()
    return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))[:size].copy()


def add_fingerprints(
    df: DataFrame, size: int = FINGERPRINT_SIZE, **texts: str
) -> DataFrame:
    """Add a fingerprint column for each ``output_column=text_column`` keyword argument.

    Texts are never truncated, and null or empty texts get an empty fingerprint. Identical texts have
    identical fingerprints and are parsed once per batch. All rows are preserved, including
    duplicates and rows with a null id, and empty input gives empty output. Existing columns with
    the output names are overwritten.
    """
    configure_arrow_batch_size(df.sparkSession)
    output_cols = list(texts)

    def fingerprint_batch(*columns):
        cache = {}

        def get_fingerprint(text: str) -> np.ndarray:
            key = xxh3_128_digest(text)
            if key not in cache:
                cache[key] = compute_fingerprint(text, size)
            return cache[key]

        fingerprints = [
            [get_fingerprint(text.as_py()) for text in column] for column in columns
        ]
        arrays = [pa.array(column, pa.list_(pa.int32())) for column in fingerprints]
        return pa.StructArray.from_arrays(arrays, output_cols)

    schema = StructType(
        [StructField(name, ArrayType(IntegerType())) for name in output_cols]
    )
    fingerprint_struct = F.arrow_udf(fingerprint_batch, schema)(
        *map(or_empty, texts.values())
    )
    return df.withColumns({name: fingerprint_struct[name] for name in output_cols})


def fingerprint_similarity(
    a: Column | str, b: Column | str, size: int = FINGERPRINT_SIZE
) -> Column:
    """Estimate Jaccard similarity as the shared fraction of the union's ``size`` smallest hashes.

    The result is 1 for identical texts, including empty ones, and is exact if the two texts have at
    most ``size`` phrases in total.
    """
    union_sketch = F.slice(F.sort_array(F.array_union(a, b)), 1, size)
    shared_hashes = F.array_intersect(union_sketch, F.array_intersect(a, b))
    return F.coalesce(
        F.try_divide(F.size(shared_hashes), F.size(union_sketch)), F.lit(1.0)
    )


def compare_texts(
    df: DataFrame, size: int = FINGERPRINT_SIZE, **other_cols: str
) -> DataFrame:
    """Add the ``fingerprint`` of ``text`` and its similarity to other text columns in the same row.

    Each ``name=text_column`` keyword argument adds ``<name>_fingerprint`` and the similarity score
    ``near_<name>``. Nulls, empty texts and duplicates are handled as in ``add_fingerprints``.
    """
    fingerprint_cols = {
        f"{name}_fingerprint": column for name, column in other_cols.items()
    }
    similarity_cols = {
        f"near_{name}": fingerprint_similarity(
            "fingerprint", f"{name}_fingerprint", size
        )
        for name in other_cols
    }
    return add_fingerprints(
        df, size, fingerprint="text", **fingerprint_cols
    ).withColumns(similarity_cols)


def add_next_text(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, text, next_text``, in a cycle that follows descending ``doc_id``.

    Comparing adjacent documents gives a similarity baseline for unrelated texts. The smallest id
    wraps around to the largest, so a single document is paired with itself. Null texts become
    empty, rows with a null ``doc_id`` are dropped, and duplicate ids are deduplicated. Extra columns
    are ignored, and empty input gives empty output.

    Documents are range-partitioned by id, and the one at each range's upper bound is replicated to
    the next range with ``guest = 1``. This pairs texts of any length in a single shuffle.
    """
    texts = select_texts(docs)
    spark = texts.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    probabilities = [i / num_partitions for i in range(1, num_partitions + 1)]
    quantiles = F.percentile_approx("doc_id", probabilities, 20 * num_partitions)
    upper_bounds, max_id = texts.agg(quantiles, F.max("doc_id")).first()
    if max_id is None:
        return texts.withColumn("next_text", F.col("text"))
    upper_bounds = np.unique([*upper_bounds, max_id])

    is_boundary = F.col("doc_id").isin(upper_bounds.tolist())
    replica_index = F.explode(F.sequence(F.lit(0), is_boundary.cast("int")))
    window_spec = Window.partitionBy("range").orderBy("guest", F.desc("doc_id"))
    return (
        texts.withColumn("guest", replica_index)
        .withColumn(
            "range",
            (find_range_index(spark, "doc_id", upper_bounds) + F.col("guest"))
            % len(upper_bounds),
        )
        .repartitionById(len(upper_bounds), "range")
        .withColumn("next_text", F.lead("text").over(window_spec))
        .filter(F.col("guest") == 0)
        .select("doc_id", "text", "next_text")
    )
