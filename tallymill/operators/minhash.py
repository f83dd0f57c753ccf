"""MinHash signatures from linear hash functions (Broder, 1997)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRIME = 2**31 - 1
COEFFICIENT_LIMIT = 1_000_000
MAX_HASHES = 4_096


@dataclass(frozen=True)
class LinearHashes:
    """A family of hash functions ``(a * x + b) mod (2^31 - 1)``, stored as ``(a, b)`` in signature order."""

    coefficients: tuple[tuple[int, int], ...]

    def __post_init__(self):
        if not 0 < len(self.coefficients) <= MAX_HASHES:
            raise ValueError(f"a signature needs 1 to {MAX_HASHES} hash functions")
        if not all(0 < a < PRIME and 0 <= b < PRIME for a, b in self.coefficients):
            raise ValueError(
                f"coefficients must lie below {PRIME}, and factors above 0"
            )

    def __len__(self) -> int:
        return len(self.coefficients)

    @classmethod
    def from_table(cls, coefficients_df: DataFrame) -> "LinearHashes":
        """Load the hash functions from ``(hash_no, coef_a, coef_b)`` rows."""
        rows = coefficients_df.orderBy("hash_no").limit(MAX_HASHES + 1).collect()
        return cls(tuple((row.coef_a, row.coef_b) for row in rows))

    @classmethod
    def from_seed(
        cls, count: int = 100, seed: int = 42, limit: int = COEFFICIENT_LIMIT
    ) -> "LinearHashes":
        """Generate random coefficients below ``limit``, drawing all multipliers first and then all offsets."""
        rng = np.random.RandomState(seed)
        multipliers = rng.randint(1, limit, count)
        offsets = rng.randint(0, limit, count)
        return cls(tuple(zip(multipliers.tolist(), offsets.tolist())))

    def signature(self, feature_ids: Column, modulus: int | None = None) -> Column:
        """Compute the MinHash signature of an array of integers below 2^32.

        The result is a generator column: selecting it drops rows with a null or empty array. If ``modulus``
        is given, it is applied to the hash values before taking the minimum. Each batch is hashed as one flat
        vector, which is several times faster than a hundred ``min`` aggregates and needs no shuffle.
        """
        coefficients = self.coefficients
        divisors = [PRIME, modulus] if modulus else [PRIME]

        @F.arrow_udf("array<array<int>>")
        def minhash(batch: pa.Array) -> pa.Array:
            lengths = batch.value_lengths().fill_null(0).to_numpy()
            non_empty = lengths > 0
            starts = (np.cumsum(lengths) - lengths)[non_empty]
            values = batch.flatten().to_numpy().astype(np.uint64)
            min_hashes = np.empty((len(starts), len(coefficients)), np.int32)
            for index, (multiplier, offset) in enumerate(coefficients):
                hashed = values * np.uint64(multiplier) + np.uint64(offset)
                for divisor in map(np.uint64, divisors):
                    hashed -= hashed // divisor * divisor
                min_hashes[:, index] = np.minimum.reduceat(hashed, starts)
            list_offsets = np.arange(0, min_hashes.size + 1, len(coefficients))
            signatures = pa.ListArray.from_arrays(list_offsets, min_hashes.ravel())
            return pa.ListArray.from_arrays(
                np.append(0, np.cumsum(non_empty)), signatures
            )

        return F.explode(minhash(feature_ids))


def hash_features(features: Column) -> Column:
    """Map each feature to the first 32 bits of its MD5 hash, so no vocabulary is needed."""
    return F.transform(
        features,
        lambda feature: F.conv(F.substring(F.md5(feature), 1, 8), 16, 10).cast(
            "bigint"
        ),
    )


def with_minhash_signature(feature_sets: DataFrame, hashes: LinearHashes) -> DataFrame:
    """Add a MinHash ``signature`` of each row's ``features``, dropping rows that have none."""
    return feature_sets.withColumn(
        "signature", hashes.signature(hash_features(F.col("features")))
    )


def minhash_incidence(
    incidence: DataFrame, size: int, hashes: LinearHashes
) -> DataFrame:
    """Compute ``(doc_id, signature)`` from ``feature_id`` values, hashed modulo the vocabulary ``size``."""
    if size > 2**32:
        raise ValueError(
            "the vocabulary is too large to hash by number; use sign_features"
        )
    ids_by_doc = incidence.groupBy("doc_id").agg(
        F.collect_set("feature_id").alias("ids")
    )
    return ids_by_doc.select(
        "doc_id", hashes.signature(F.col("ids"), size).alias("signature")
    )


def merge_signatures(signatures: DataFrame, length: int) -> DataFrame:
    """Merge signatures per ``doc_id`` by element-wise minimum, giving the signature of the sets' union."""
    min_exprs = ", ".join(f"min(signature[{index}])" for index in range(length))
    return signatures.groupBy("doc_id").agg(
        F.expr(f"array({min_exprs})").alias("signature")
    )
