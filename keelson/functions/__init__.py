"""Column-level functions: titles, family features, codes and rounding."""

from keelson.functions.columns import (
    col_or,
    encode_lenient,
    encode_strict,
    family_size,
    fare_per_person,
    is_alone,
    make_name,
    map_literal,
    q,
    round_half_even,
    title_code,
    title_group,
    title_raw,
)

__all__ = [
    "col_or", "encode_lenient", "encode_strict", "family_size", "fare_per_person",
    "is_alone", "make_name", "map_literal", "q", "round_half_even", "title_code",
    "title_group", "title_raw",
]
