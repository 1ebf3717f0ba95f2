"""Lossless bit packing of measure columns to reduce shuffle size.

Spark compresses shuffled rows poorly. A measure with at most two decimals within ±327 needs only two bytes, so up to
four fit in one ``bigint``. Other values stay in their original column, which is otherwise null and adds little overhead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sillon.functions.numeric import from_fixed_point, to_fixed_point
from sillon.functions.reuse import built_once

_DECIMAL_PLACES = 2
_BITS_PER_VALUE = 16
# Added to each code, reserving 0 as the sentinel for a value stored in its original column.
_ENCODING_OFFSET = 2.0 ** (_BITS_PER_VALUE - 1)


def pack(frame: DataFrame, *groups: tuple[str, ...]) -> DataFrame:
    """Pack each group of up to four double columns into a ``bigint``. Column pruning then applies only per group."""
    code_columns = _encode_columns(*groups)
    return (
        frame.withColumns(code_columns)
        .withColumns(_pack_columns(*groups))
        .drop(*code_columns)
    )


def unpack(frame: DataFrame, *groups: tuple[str, ...]) -> DataFrame:
    """Restore the original columns bit for bit. Inverse of :func:`pack`."""
    return frame.withColumns(_unpack_columns(*groups)).drop(
        *map(_packed_column_name, groups)
    )


@built_once
def _encode_columns(*groups: tuple[str, ...]) -> dict[str, Column]:
    return {
        f"_code_{name}": _encode_value(F.col(name))
        for group in groups
        for name in group
    }


@built_once
def _pack_columns(*groups: tuple[str, ...]) -> dict[str, Column]:
    columns = {}
    for group in groups:
        packed = F.lit(0)
        for slot, name in enumerate(group):
            code = F.col(f"_code_{name}")
            packed = packed.bitwiseOR(F.shiftleft(code, slot * _BITS_PER_VALUE))
            columns[name] = F.when(code == 0, F.col(name))
        columns[_packed_column_name(group)] = packed
    return columns


@built_once
def _unpack_columns(*groups: tuple[str, ...]) -> dict[str, Column]:
    columns = {}
    for group in groups:
        for slot, name in enumerate(group):
            code = F.shiftright(
                _packed_column_name(group), slot * _BITS_PER_VALUE
            ).bitwiseAND(2**_BITS_PER_VALUE - 1)
            columns[name] = F.when(code == 0, F.col(name)).otherwise(
                from_fixed_point(code - _ENCODING_OFFSET, _DECIMAL_PLACES)
            )
    return columns


def _packed_column_name(group: tuple[str, ...]) -> str:
    return f"_packed_{group[0]}"


def _encode_value(value: Column) -> Column:
    scaled = to_fixed_point(value, _DECIMAL_PLACES)
    # Encoding -0.0 would lose its sign. It compares equal to 0.0, so detect it through its reciprocal.
    is_not_negative_zero = (value != 0) | (F.pow(value, -1) > 0)
    is_packable = (
        (F.abs(scaled) < _ENCODING_OFFSET)
        & (from_fixed_point(scaled, _DECIMAL_PLACES) == value)
        & is_not_negative_zero
    )
    return F.when(is_packable, F.floor(scaled + _ENCODING_OFFSET)).otherwise(0)
