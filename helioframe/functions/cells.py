"""Column expressions for splitting CSV lines into cells and parsing numeric values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FractionalType,
    IntegerType,
    IntegralType,
    StringType,
)

from helioframe.schema import BYTE_ORDER_MARK

# Ordered from narrowest to widest: each type can represent every value of the preceding types.
WIDENING_TYPES = (IntegerType(), DoubleType(), StringType())

_INTEGER_CHARACTERS = "0123456789+-"
_DECIMAL_CHARACTERS = "0123456789.+-eE "
_NON_FINITE_LITERALS = ("NaN", "Inf", "-Inf")

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_CELL_AND_COMMA = rf'("{_QUOTED_CONTENT}"|[^,]*+),'
_QUOTED_CELL = rf'\A"{_QUOTED_CONTENT}"\z'


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces."""
    return F.trim(line) == ""


def split_cells(line: Column, num_required_cells: int | None = None) -> Column:
    """Split a CSV line into cells. A double-quoted cell may contain commas and ``""`` as an escaped quote.

    Any other quote is treated as a literal. Text after the first ``num_required_cells`` cells may be left unsplit.
    """
    regex_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CELL_AND_COMMA), 1
    )
    plain_cells = F.split(
        line, ",", num_required_cells + 1 if num_required_cells else -1
    )
    return F.when(line.contains('"'), F.transform(regex_cells, _unquote)).otherwise(
        plain_cells
    )


def split_header_cells(header: Column) -> Column:
    """Split a header into cells, first stripping any leading byte order mark so an opening quote is recognised."""
    return split_cells(F.regexp_replace(header, f"^{BYTE_ORDER_MARK}+", ""))


def infer_type_index(cell: Column) -> Column:
    """Return the index of the first type in ``WIDENING_TYPES`` that the cell parses as, or null if it is empty."""
    candidates = (
        F.when(parse_cell(cell, dtype).isNotNull(), index)
        for index, dtype in enumerate(WIDENING_TYPES)
    )
    return F.coalesce(*candidates)


def parse_cell(cell: Column, data_type: DataType) -> Column:
    """Parse a cell as ``data_type``, returning null if it is empty or malformed.

    A plain cast is too lenient for numbers: it accepts Java literal syntax, so it parses ``72F`` as 72.
    """
    if isinstance(data_type, IntegralType):
        is_well_formed = _contains_only(cell, _INTEGER_CHARACTERS)
    elif isinstance(data_type, FractionalType):
        is_well_formed = _contains_only(cell, _DECIMAL_CHARACTERS) | cell.isin(
            *_NON_FINITE_LITERALS
        )
    else:
        is_well_formed = cell != ""
    return F.when(is_well_formed, cell).try_cast(data_type)


def _contains_only(cell: Column, allowed_chars: str) -> Column:
    return F.btrim(cell, F.lit(allowed_chars)) == ""


def _unquote(cell: Column) -> Column:
    content = F.substr(cell, F.lit(2), F.length(cell) - 2)
    return F.when(
        cell.rlike(_QUOTED_CELL), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(cell)
