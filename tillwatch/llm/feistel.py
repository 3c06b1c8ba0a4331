"""A keyed permutation of mixed-radix numbers, implemented as a column expression.

A value is an array of symbols, each with a ``digit`` less than its ``radix``. The symbols at even
and odd positions form the two halves of a Feistel network (Black and Rogaway, 2002). Each round
adds keyed SHA-256 digests of one half to the other, modulo the radices. The permutation is
format-preserving by construction, so no cycle walking is needed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.llm.columns import let

ROUNDS = 12


def symbol(digit: Column, radix: Column | int) -> Column:
    """Build the (digit, radix) struct for one position. A radix of 1 keeps the position fixed."""
    return F.struct(
        digit.cast("int").alias("digit"), F.lit(radix).cast("int").alias("radix")
    )


def permute(symbols: Column, key: str, tweak: Column, inverse: bool = False) -> Column:
    """Return the permuted digits. Each key and tweak selects a different permutation."""
    secret = hashlib.sha256(key.encode()).hexdigest()
    rounds, sign = (range(ROUNDS)[::-1], -1) if inverse else (range(ROUNDS), 1)

    def apply_network(value: Column) -> Column:
        def apply_round(digits: Column, round_index: Column) -> Column:
            def is_active(position: Column) -> Column:
                return position % 2 == round_index % 2

            def shift_digit(digit: Column, position: Column, seed: Column) -> Column:
                digest = F.sha2(F.concat(seed, position.cast("string")), 256)
                offset = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
                return F.pmod(digit + sign * offset, value[position]["radix"]).cast(
                    "int"
                )

            inactive_half = F.filter(digits, lambda _, position: ~is_active(position))
            parts = (tweak, round_index, value["radix"], inactive_half)
            message = F.concat_ws(
                "|", F.lit(secret), *(part.cast("string") for part in parts)
            )
            return let(
                F.sha2(message, 256),
                lambda seed: F.transform(
                    digits,
                    lambda d, i: F.when(
                        is_active(i), shift_digit(d, i, seed)
                    ).otherwise(d),
                ),
            )

        return F.aggregate(F.lit(list(rounds)), value["digit"], apply_round)

    return let(symbols, apply_network)
