"""Compact fingerprints for estimating text similarity, using built-in Spark functions.

One-permutation MinHash (Li, Owen and Zhang, NIPS 2012) hashes each shingle once: the top bits
select a bin, and each bin keeps its minimum hash. Densification fills each empty bin from the first
non-empty bin in its own random probe sequence (Shrivastava, ICML 2017). Only a few low bits of each
bin are stored, and the estimate corrects for the resulting collisions (Li and König, WWW 2010).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harborspark.llm.expressions import WORD_PATTERN, indices, let

PROBES_PER_STEP = 8
PROBES_PER_BIN = 4


@dataclass(frozen=True)
class MinHash:
    """MinHash with ``bins`` values of ``bits`` bits each, over shingles of ``width`` words."""

    bins: int = 128
    bits: int = 8
    width: int = 5

    def __post_init__(self):
        if self.bins < 64 or self.bins.bit_count() != 1:
            raise ValueError("bins must be a power of two, 64 or more")
        if self.bits not in (1, 2, 4, 8, 16, 32):
            raise ValueError("bits must be a power of two, 32 at most")

    def fingerprint(self, text: Column) -> Column:
        """Compute the fingerprint of ``text``, packed into an array of longs.

        Case and whitespace differences are ignored. A text with fewer than ``width`` words is one
        shingle. Nulls and texts without words share a fingerprint that is dissimilar to all others.
        """
        words = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
        )
        shingles = let(
            F.transform(words, lambda word: F.xxhash64(word)), self._shingles
        )
        return let(
            let(let(F.sort_array(shingles), self._minima), self._densified),
            self._packed,
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts from their fingerprints."""
        mismatch_counts = F.zip_with(left, right, self._differing_fields)
        match_rate = (
            1
            - F.aggregate(mismatch_counts, F.lit(0), lambda acc, x: acc + x) / self.bins
        )
        collision_prob = 2.0**-self.bits
        return F.greatest(
            (match_rate - collision_prob) / (1 - collision_prob), F.lit(0.0)
        )

    def _shingles(self, words: Column) -> Column:
        num_shingles = F.greatest(
            F.size(words) - self.width + 1, F.least(F.size(words), F.lit(1))
        )
        return F.transform(
            indices(num_shingles),
            lambda i: F.xxhash64(*(F.get(words, i + j) for j in range(self.width))),
        )

    def _bin(self, hash_value: Column) -> Column:
        return (
            F.shiftright(hash_value, 65 - self.bins.bit_length()).cast("int")
            + self.bins // 2
        )

    def _minima(self, sorted_hashes: Column) -> Column:
        return F.filter(
            sorted_hashes,
            lambda h, i: (i == 0) | (self._bin(h) > self._bin(sorted_hashes[i - 1])),
        )

    def _densified(self, minima: Column) -> Column:
        """Fill empty bins by probing, falling back to the lowest non-empty bin."""

        def fill_empty_bins(values: Column) -> Column:
            def find_fill_value(bin_index: Column) -> Column:
                def probe(acc: Column, step: Column) -> Column:
                    probe_hashes = (
                        F.xxhash64(bin_index, step, F.lit(n))
                        for n in range(PROBES_PER_STEP)
                    )
                    return F.coalesce(
                        acc, *(values[F.pmod(h, self.bins)] for h in probe_hashes)
                    )

                steps = indices(F.lit(PROBES_PER_BIN * self.bins // PROBES_PER_STEP))
                return F.aggregate(steps, F.lit(None).cast("long"), probe)

            return F.transform(
                values,
                lambda value, i: F.coalesce(
                    value, find_fill_value(i), F.get(minima, 0)
                ),
            )

        def to_bin_array(minima_by_bin: Column) -> Column:
            return F.transform(
                indices(F.lit(self.bins)), lambda i: F.try_element_at(minima_by_bin, i)
            )

        minima_by_bin = F.map_from_arrays(
            F.transform(minima, lambda h: self._bin(h)), minima
        )
        return let(let(minima_by_bin, to_bin_array), fill_empty_bins)

    def _packed(self, values: Column) -> Column:
        """Bit-pack values, hashing each with its bin index so copied values collide independently."""
        fields_per_long = 64 // self.bits

        def append_field(packed: Column, i: Column) -> Column:
            low_bits = F.xxhash64(values[i], i).bitwiseAND(2**self.bits - 1)
            return F.shiftleft(packed, self.bits).bitwiseOR(low_bits)

        def pack_long(n: Column) -> Column:
            bin_indices = F.sequence(
                n * fields_per_long, n * fields_per_long + fields_per_long - 1
            )
            return F.aggregate(bin_indices, F.lit(0).cast("long"), append_field)

        return F.transform(indices(F.lit(self.bins // fields_per_long)), pack_long)

    def _differing_fields(self, left: Column, right: Column) -> Column:
        diff_bits = left.bitwiseXOR(right)
        for step in range(self.bits.bit_length() - 1):
            diff_bits = diff_bits.bitwiseOR(F.shiftrightunsigned(diff_bits, 2**step))
        if self.bits > 1:
            diff_bits = diff_bits.bitwiseAND(
                sum(2**offset for offset in range(0, 64, self.bits))
            )
        return F.bit_count(diff_bits)


def fingerprint_documents(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Add a ``fingerprint`` column; see :meth:`MinHash.fingerprint` for null, empty and short texts.

    Identical texts, including duplicate rows, get identical fingerprints. No shuffle is required.
    """
    return docs.withColumn("fingerprint", minhash.fingerprint(F.col("text")))


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a fixed-length, lowercase hexadecimal string."""
    hex_chunks = F.transform(fingerprint, lambda packed: F.lpad(F.hex(packed), 16, "0"))
    return F.lower(F.array_join(hex_chunks, ""))
