"""Column builders for certificate texts, file names and the extraction prompt."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters of certificate text sent to the model per document.
PROMPT_TEXT_CAP = 10000

# Prefix of the text stored for a file whose PDF could not be read.
READ_ERROR_PREFIX = "ERROR_PDF: "

# The fields the model must return, in this order.
EXTRACTION_FIELDS = (
    "certificate_id",
    "order_id",
    "serial_number",
    "calibration_date",
    "raw_temperature",
    "raw_temp_u",
    "raw_humidity",
    "raw_hum_u",
)

# Instructions placed before each certificate text. The rules ask for a bare
# JSON object, null for anything not printed, numbers without units and with a
# decimal point, and the certificate number exactly as printed.
PROMPT_HEADER = (
    "You read calibration certificates issued by a laboratory and return their key data.\n"
    "Answer with one JSON object and nothing else: no prose, no code fences.\n"
    "Use exactly these keys, with string values or null when the value is not printed:\n"
    "  certificate_id: the certificate number as printed, NNNN/YY\n"
    "  order_id: the work order number\n"
    "  serial_number: the instrument serial number, exactly as printed\n"
    "  calibration_date: the calibration date as DD/MM/YYYY\n"
    "  raw_temperature: ambient temperature during calibration, in degrees Celsius\n"
    "  raw_temp_u: uncertainty of that temperature\n"
    "  raw_humidity: relative humidity during calibration, in percent\n"
    "  raw_hum_u: uncertainty of that humidity\n"
    "Write numbers without units and with a decimal point, never a comma.\n"
    "Certificate text:\n"
)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_length(text: Column | str) -> Column:
    """Length in characters (Unicode code points)."""
    return F.length(_c(text))


def truncated_text(text: Column | str, cap: int = PROMPT_TEXT_CAP) -> Column:
    """The first ``cap`` characters of the text."""
    return F.substring(_c(text), 1, cap)


def is_truncated(text: Column | str, cap: int = PROMPT_TEXT_CAP) -> Column:
    """Whether the text is longer than ``cap`` characters (exactly ``cap`` is not)."""
    return F.length(_c(text)) > F.lit(cap)


def build_prompt(text: Column | str, cap: int = PROMPT_TEXT_CAP,
                 header: str = PROMPT_HEADER) -> Column:
    """The extraction prompt: instructions followed by the capped certificate text."""
    return F.concat(F.lit(header), truncated_text(text, cap))


def base_name(path: Column | str) -> Column:
    """The part of a path after its last ``/`` (the whole text when there is none)."""
    return F.substring_index(_c(path), "/", -1)


def is_pdf_name(name: Column | str) -> Column:
    """Whether a file name ends with ``.pdf`` in any letter case."""
    return F.lower(_c(name)).endswith(".pdf")
