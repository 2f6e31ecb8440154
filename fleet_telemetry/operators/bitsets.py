"""Integer bitsets stored as 64-bit words, which shrink the shuffle input of an exact ``distinct`` by up to 64x."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleet_telemetry.functions.sql import identifier_list, aliased_columns, quoted


def pack_bits(df: DataFrame, keys: Sequence[str], number_expr: str) -> DataFrame:
    """Pack integers into a ``bits`` mask per key and ``word``, starting at ``64 * word``. Duplicates set the same bit."""
    return df.groupBy(*keys, *aliased_columns(word=f"({number_expr}) >> 6")).agg(
        *aliased_columns(bits=f"bit_or(1L << int(({number_expr}) & 63))")
    )


def find_missing_numbers(
    bitset_df: DataFrame, keys: Sequence[str], count: int, output_col: str
) -> DataFrame:
    """For each key in the output of ``pack_bits``, return a row per missing integer from 0 to ``count - 1``.

    Each stored word generates the empty words before it, and the last also generates the trailing ones.
    Words with all bits set are filtered out before being exploded into integers.
    """
    window = f"(PARTITION BY {identifier_list(keys)} ORDER BY word)"
    last_word = (count - 1) >> 6
    return (
        bitset_df.selectExpr(
            "*",
            f"greatest(lag(word) OVER {window} + 1, 0) AS _from",
            f"least(if(lead(word) OVER {window} IS NULL, NULL, word), {last_word}) AS _to",
        )
        .filter("_from <= _to")
        .selectExpr("*", "explode(sequence(_from, _to)) AS _word")
        .selectExpr(*map(quoted, keys), "_word", "if(_word = word, bits, 0) AS bits")
        .filter("bits != -1")
        .selectExpr(
            "*",
            f"explode(sequence(_word * 64, least(_word * 64 + 63, {count - 1}))) AS {quoted(output_col)}",
        )
        .filter(f"getbit(bits, int({quoted(output_col)} & 63)) = 0")
        .select(*keys, output_col)
    )
