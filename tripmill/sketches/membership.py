"""A Bloom filter of known trips, stored as a table so that it need not fit on one machine."""

from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.keys import fingerprint
from tripmill.incremental.deliveries import exclude_withdrawals
from tripmill.operators.trips import distinct_keys
from tripmill.schema import TRIP_KEY
from tripmill.sinks.datasets import replace_dataset
from tripmill.sources.tables import read_dataset, read_deliveries, read_reports
from tripmill.storage import create_work_folder

# Four keys per 64-bit word and five bits per key give a false positive rate of about 0.5%.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 5


@dataclass(frozen=True)
class TripBloomFilter:
    """A blocked Bloom filter of 64-bit `words`. Each key maps to one word, so a lookup is a join."""

    words: DataFrame
    word_count: int

    @classmethod
    def store(cls, reports: DataFrame, path: str) -> Self:
        """Build a filter of the reports' trip keys, sized by row count, and overwrite `path`."""
        word_count = reports.count() // _KEYS_PER_WORD + 1
        words = reports.groupBy(_word_index(word_count).alias("word_number")).agg(
            F.bit_or(_bit_mask()).alias("bits"),
            F.lit(word_count).cast("long").alias("word_count"),
        )
        return cls(replace_dataset(words, path), word_count)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Read a filter written by `store`."""
        words = read_dataset(spark, path)
        first_row = words.select("word_count").first()
        return cls(words, first_row.word_count if first_row else 1)

    def screen(self, trips: DataFrame) -> DataFrame:
        """Add `maybe_seen`, which is true for every known trip and for a few false positives."""
        mask = _bit_mask()
        return (
            trips.withColumn("word_number", _word_index(self.word_count))
            .join(self.words.select("word_number", "bits"), "word_number", "left")
            .withColumn("maybe_seen", F.col("bits").bitwiseAND(mask).eqNullSafe(mask))
            .drop("word_number", "bits")
        )


def _word_index(word_count: int) -> Column:
    return F.pmod(fingerprint(*TRIP_KEY, seed=1), word_count)


def _bit_mask() -> Column:
    digest = fingerprint(*TRIP_KEY, seed=2)
    bit_positions = [
        F.shiftright(digest, 6 * index).bitwiseAND(63) for index in range(_BITS_PER_KEY)
    ]
    one = F.lit(1).cast("long")
    bits = [
        F.call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def approx_seen_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag newly delivered trips that may already be known, so only those need an exact lookup."""
    path = f"{create_work_folder(spark, 'sketches')}/known_trips"
    bloom_filter = TripBloomFilter.store(read_reports(spark, data_dir), path)
    return bloom_filter.screen(
        distinct_keys(exclude_withdrawals(read_deliveries(spark, data_dir)))
    )
