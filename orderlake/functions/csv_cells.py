"""Split CSV records into cells and validate their quoting.

``from_csv`` needs the number of columns in advance and cannot distinguish a short record from one
with trailing empty cells. The column count varies between export files, so records are split by regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

EXPORT_ENCODING = "ISO-8859-1"

# An escaped (doubled) quote matches as two adjacent quoted segments. Possessive quantifiers keep
# matching iterative, however many segments a cell contains.
QUOTED_SEGMENTS_PATTERN = r'(?:"[^"]*")*+'
CELL_PATTERN = rf"{QUOTED_SEGMENTS_PATTERN}[^,]*"
UNTERMINATED_RECORD_PATTERN = (
    rf'^(?:{QUOTED_SEGMENTS_PATTERN}(?!")[^,]*,)*+{QUOTED_SEGMENTS_PATTERN}"[^"]*\z'
)
_VALID_CELL_PATTERN = r'(?:(?:"[^"]*")++|(?!")[^,\n]*+)'
VALID_QUOTING_PATTERN = rf"^{_VALID_CELL_PATTERN}(?:,{_VALID_CELL_PATTERN})*+\r?\z"


def split_cells(record_col: str) -> Column:
    """Split the Latin-1 record in the named binary column into unquoted cells.

    Records without quotes use a plain comma split.
    """
    text_sql = f"decode({record_col}, '{EXPORT_ENCODING}')"
    raw_cells_sql = (
        f"regexp_extract_all(concat(',', {text_sql}), r',({CELL_PATTERN})', 1)"
    )
    unquoted = F.expr(f"""transform({raw_cells_sql}, cell -> CASE
                WHEN startswith(cell, '"') AND endswith(cell, '"')
                THEN replace(substr(cell, 2, length(cell) - 2), '""', '"')
                ELSE cell END)""")
    return F.when(F.contains(record_col, F.lit(b'"')), unquoted).otherwise(
        F.split(F.expr(text_sql), ",")
    )


def ends_inside_quotes(text: Column) -> Column:
    """Return true if ``text``, read from the start of a record, ends inside a quoted cell.

    Only a leading quote opens a quoted cell, so an inch mark in an unquoted cell is treated as a literal.
    """
    return text.rlike(UNTERMINATED_RECORD_PATTERN)


def has_valid_quoting(record: Column) -> Column:
    """Return false if a cell has text after its closing quote.

    This happens, for example, when an unmatched quote is closed by the next cell's opening quote.
    """
    return record.rlike(VALID_QUOTING_PATTERN)
