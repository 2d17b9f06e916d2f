"""Cell-name parsing: face, sector and band.

Cell names look like ``<face>_N<band digits><sector letter>_<carrier>``, e.g.
``LKXN000123_N077A_1``.  Parsing is done with built-in regular expressions so
that it runs as part of the scan's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from qualiscope.catalog import BAND_77_ALIASES
from qualiscope.functions.util import col_of

# Name anchored at its start: face text, band token with a sector letter, then
# an underscore and a carrier digit.
FACE_SECTOR_PATTERN = r"^([^_]+)_N[0-9]{3}([A-Z])_[0-9]"
# First band token between underscores, with the character that follows it.
BAND_PATTERN = r"_N([0-9]{3})([A-Z]?)_([0-9]?)"


def face(cell) -> Column:
    return F.nullif(F.regexp_extract(col_of(cell), FACE_SECTOR_PATTERN, 1), F.lit(""))


def sector(cell) -> Column:
    return F.nullif(F.regexp_extract(col_of(cell), FACE_SECTOR_PATTERN, 2), F.lit(""))


def band(cell) -> Column:
    """'CBand' / 'DOD' for the lettered 077 carriers 1 and 2, else 'Band <n>'.

    Names without a band token give 'Unknown'.
    """
    cell = col_of(cell)
    digits = F.regexp_extract(cell, BAND_PATTERN, 1)
    letter = F.regexp_extract(cell, BAND_PATTERN, 2)
    carrier = F.regexp_extract(cell, BAND_PATTERN, 3)
    lettered_77 = (digits == "077") & (letter != "")
    return (
        F.when(digits == "", F.lit("Unknown"))
        .when(lettered_77 & (carrier == "1"), F.lit("CBand"))
        .when(lettered_77 & (carrier == "2"), F.lit("DOD"))
        .otherwise(F.concat(F.lit("Band "), digits.cast("int").cast("string")))
    )


def expand_bands(bands: list[str] | None) -> list[str] | None:
    """'Band 77' also selects the C-band splits; the reverse does not hold."""
    if not bands:
        return bands
    out = list(dict.fromkeys(bands))
    if "Band 77" in out:
        out += [b for b in BAND_77_ALIASES if b not in out]
    return out
