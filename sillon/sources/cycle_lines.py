"""Parse and validate the CSV lines in which farms submit late and corrected crop cycles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sillon.functions import text
from sillon.schemas import CYCLE_KEY, DATE, DECLARATION, DOUBLE, INT

_PARSERS_BY_TYPE = {INT: text.integer, DATE: text.iso_date, DOUBLE: text.number}

# Match a field up to the next unquoted comma. from_csv is not used because it silently repairs unclosed quotes.
_FIELD_PATTERN = r'\G((?:[^,"]++|"[^"]*+")*+),'


def parse_cycle_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into ten typed columns and a rejection reason, ``motif``. Blank lines and headers are skipped.

    ``motif`` is the first of 'field_count', 'bad_value' and 'missing_key' that applies, or null for a valid line.
    All parsed columns are null for a rejected line.
    """
    fields = F.transform(
        F.regexp_extract_all(F.concat("ligne", F.lit(",")), F.lit(_FIELD_PATTERN)),
        _unquote_field,
    )
    raw_columns = {
        name: F.get("fields", position)
        for position, name in enumerate(DECLARATION.names)
    }
    typed_columns = {
        field.name: _PARSERS_BY_TYPE[field.dataType](raw_columns[field.name])
        for field in DECLARATION
        if field.dataType in _PARSERS_BY_TYPE
    }

    has_unclosed_quote = F.regexp_count("ligne", F.lit('"')) % 2 == 1
    rejection_reason = (
        F.when(
            has_unclosed_quote | (F.size("fields") != len(DECLARATION)), "field_count"
        )
        .when(
            F.greatest(
                *(
                    raw_columns[name].isNotNull() & F.isnull(name)
                    for name in typed_columns
                )
            ),
            "bad_value",
        )
        .when(F.greatest(*(F.isnull(name) for name in CYCLE_KEY)), "missing_key")
    )
    is_blank_or_header = F.col("ligne").rlike(
        r'\A(\s*\z| *("?) *parcelle_id *\2 *(,|\z))'
    )
    return (
        lines_df.where(~is_blank_or_header)
        .withColumn("fields", fields)
        .withColumns(raw_columns | typed_columns)
        .withColumn("motif", rejection_reason)
        .withColumns(
            {name: F.when(F.isnull("motif"), F.col(name)) for name in DECLARATION.names}
        )
        .drop("fields")
    )


def get_accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines as typed declarations."""
    return parsed_df.where(F.isnull("motif")).select(
        "ligne_id", "site_id", *DECLARATION.names, "recu_le"
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their file name, raw text and rejection reason."""
    return parsed_df.where(F.isnotnull("motif")).drop(*DECLARATION.names)


def _unquote_field(field: Column) -> Column:
    """Strip enclosing quotes and spaces and unescape inner quotes. Return null if the result is empty."""
    field = F.trim(field)
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    content = F.when(
        field.startswith('"') & field.endswith('"'), F.trim(unquoted)
    ).otherwise(field)
    return F.when(content != "", content)
