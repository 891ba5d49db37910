"""Column expressions for cleaning names and text.

Everything here returns a native Spark ``Column`` so the work stays inside
whole-stage code generation: no Python runs per row.

The cleaning rules are those of the spreadsheet conversion step:

* ``ascii_fold`` turns accented Latin text into plain ASCII (``ñ`` -> ``n``,
  ``ß`` -> ``ss``) and romanises Greek and Cyrillic, keeping case.
* ``strip_whitespace`` removes every kind of whitespace at both ends, like
  Python's ``str.strip()`` (Spark's ``trim`` only removes spaces).
* ``strip_punctuation`` deletes everything that is not an ASCII letter, digit,
  underscore or whitespace.
* ``clean_name`` chains them into the rule used for column, file and table
  names: fold, delete punctuation, strip, space to ``_``, lower-case.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Folds that expand one character into several (translate() is one-to-one).
MULTI_CHAR_FOLDS = (
    ("ß", "ss"),
    ("ẞ", "SS"),
    ("Æ", "AE"),
    ("æ", "ae"),
    ("Œ", "OE"),
    ("œ", "oe"),
    ("Ĳ", "IJ"),
    ("ĳ", "ij"),
    ("Þ", "Th"),
    ("þ", "th"),
    ("…", "..."),
    ("«", "<<"),
    ("»", ">>"),
    ("°", "deg"),
    ("€", "EUR"),
    ("½", "1/2"),
    ("¼", "1/4"),
    ("¾", "3/4"),
)

# One-to-one folds beside the Latin letters: stroked letters, typographic
# punctuation, raised digits and ordinals. Every space character is a space.
SINGLE_CHAR_FOLDS = (
    ("Ø", "O"),
    ("ø", "o"),
    ("Đ", "D"),
    ("đ", "d"),
    ("Ð", "D"),
    ("ð", "d"),
    ("Ł", "L"),
    ("ł", "l"),
    ("Ħ", "H"),
    ("ħ", "h"),
    ("ı", "i"),
    ("Ŧ", "T"),
    ("ŧ", "t"),
    ("ſ", "s"),
    ("‘", "'"),
    ("’", "'"),
    ("‚", "'"),
    ("“", '"'),
    ("”", '"'),
    ("„", '"'),
    ("–", "-"),
    ("—", "-"),
    ("¿", "?"),
    ("¡", "!"),
    ("¹", "1"),
    ("²", "2"),
    ("³", "3"),
    ("º", "o"),
    ("ª", "a"),
    *((chr(cp), " ") for cp in range(0x80, 0x3001) if chr(cp).isspace()),
)

# Greek and Cyrillic letters and the Latin letter that stands for each.
ROMAN_LETTERS = (
    ("αβγδεζηικλμνξοπρσςτυω", "abgdezeiklmnxoprsstuo"),
    ("абвгдеёзиійїклмнопрстуфыэєґ", "abvgdeeziiiiklmnoprstufyeeg"),
    # These take an h behind them: ж is zh, θ is th.
    ("жхчшθφχ", "zkcstpk"),
)
ROMAN_WITH_H = "жхчшθφχ"
# Letters that are read as two others of their script.
ROMAN_PAIRS = (("щ", "шч"), ("ц", "тс"), ("ю", "иу"), ("я", "иа"), ("ψ", "πσ"))

# Blocks of precomposed Latin letters whose decomposition gives an ASCII base.
_LATIN_RANGES = ((0x00C0, 0x0250), (0x1E00, 0x1F00))


@lru_cache(maxsize=1)
def latin_fold_table() -> tuple[str, str]:
    """(from, to) strings for ``translate``: each precomposed Latin letter to
    its ASCII base letter, derived from Unicode decomposition."""
    explicit = {src for src, _ in SINGLE_CHAR_FOLDS} | {src for src, _ in MULTI_CHAR_FOLDS}
    src, dst = [], []
    for lo, hi in _LATIN_RANGES:
        for cp in range(lo, hi):
            ch = chr(cp)
            if ch in explicit:
                continue
            base = "".join(c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c))
            if len(base) == 1 and base.isascii() and base.isalpha():
                src.append(ch)
                dst.append(base)
    for a, b in SINGLE_CHAR_FOLDS:
        src.append(a)
        dst.append(b)
    return "".join(src), "".join(dst)


@lru_cache(maxsize=1)
def roman_table() -> tuple[str, str]:
    """(from, to) strings for ``translate``: Greek and Cyrillic letters of both
    cases, Greek ones also with their accents, to Latin letters."""
    letters = {a: b for source, target in ROMAN_LETTERS for a, b in zip(source, target, strict=True)}
    letters |= {a.upper(): b.upper() for a, b in letters.items()}
    for cp in (*range(0x0370, 0x0400), *range(0x1F00, 0x2000)):
        base = unicodedata.normalize("NFD", chr(cp))[0]
        if base in letters:
            letters.setdefault(chr(cp), letters[base])
    return "".join(letters), "".join(letters.values())


@lru_cache(maxsize=1)
def python_whitespace() -> str:
    """Every character Python's ``str.strip()``/``\\s`` treats as whitespace."""
    return "".join(chr(cp) for cp in range(0x3001) if chr(cp).isspace())


def _regex_class_escape(chars: str) -> str:
    return "".join(f"\\x{{{ord(c):04x}}}" for c in chars)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def romanise(c: Column | str) -> Column:
    """Greek and Cyrillic letters in Latin ones, Greek accents dropped; a capital
    makes only the first letter a capital (``Щ`` is ``Shch``)."""
    out = _col(c)
    for letter, pair in ROMAN_PAIRS:
        out = F.replace(F.replace(out, F.lit(letter), F.lit(pair)), F.lit(letter.upper()), F.lit(pair.capitalize()))
    out = F.regexp_replace(out, f"([{ROMAN_WITH_H}{ROMAN_WITH_H.upper()}])", "$1h")
    return F.translate(out, *roman_table())


def ascii_fold(c: Column | str) -> Column:
    """Fold text to ASCII, keeping case: accents dropped, ``ß`` to ``ss``, ``Æ`` to
    ``AE``, ``Ø`` to ``O``, ``³`` to ``3``, every kind of space to a space, Greek and
    Cyrillic romanised. Combining marks of decomposed text are deleted. Other
    scripts pass through."""
    text = _col(c)
    out = romanise(text)
    for src, dst in MULTI_CHAR_FOLDS:
        out = F.replace(out, F.lit(src), F.lit(dst))
    src, dst = latin_fold_table()
    out = F.translate(out, src, dst)
    # Most texts are ASCII already and need none of this.
    return F.when(F.regexp_like(text, F.lit(r"[^\x{0000}-\x{007f}]")), F.regexp_replace(out, r"\p{M}+", "")).otherwise(text)


def to_ascii(c: Column | str) -> Column:
    """``ascii_fold`` followed by deleting whatever has no ASCII form, so the
    result is pure ASCII."""
    return F.regexp_replace(ascii_fold(c), r"[^\x{0000}-\x{007f}]+", "")


def strip_whitespace(c: Column | str) -> Column:
    """Remove all whitespace at both ends (tabs, newlines, no-break spaces,
    file separators), as Python's ``str.strip()``."""
    return F.btrim(_col(c), F.lit(python_whitespace()))


def strip_punctuation(c: Column | str) -> Column:
    """Delete every character that is not an ASCII letter, digit, underscore
    or whitespace."""
    keep = "A-Za-z0-9_" + _regex_class_escape(python_whitespace())
    return F.regexp_replace(_col(c), f"[^{keep}]", "")


def clean_name(c: Column | str) -> Column:
    """Name-cleaning rule for headers, files and tables: fold to ASCII, delete
    punctuation, strip whitespace, replace each space with ``_`` (runs are not
    collapsed; tabs and newlines stay), lower-case."""
    out = strip_whitespace(strip_punctuation(ascii_fold(c)))
    return F.lower(F.replace(out, F.lit(" "), F.lit("_")))


def clean_text(c: Column | str, null_text: str | None = None) -> Column:
    """Cell-cleaning rule: fold to ASCII and strip whitespace at both ends,
    keeping case and punctuation. ``null_text`` replaces missing values
    (``"nan"`` reproduces a pandas-based conversion); by default NULL stays
    NULL."""
    out = strip_whitespace(to_ascii(c))
    if null_text is not None:
        out = F.coalesce(out, F.lit(null_text))
    return out


def file_table_name(c: Column | str, suffix: str = ".xlsx") -> Column:
    """Table name of a workbook file: every occurrence of ``suffix`` removed,
    then ``clean_name``."""
    return clean_name(F.replace(_col(c), F.lit(suffix), F.lit("")))


def normalized_key(c: Column | str) -> Column:
    """Key for near-matching ids: whitespace stripped at both ends and
    lower-cased."""
    return F.lower(strip_whitespace(c))


# The same rules as plain SQL text (DuckDB dialect), used by the SQL
# queries that state results independently of Spark.


def sql_fold(x: str) -> str:
    """SQL for ``ascii_fold`` on the Latin letters and spaces found in the
    data: ``ß`` to ``ss``, no-break space to space, accents dropped."""
    return f"strip_accents(replace(replace({x}, 'ß', 'ss'), chr(160), ' '))"


def sql_strip(x: str) -> str:
    """SQL for ``strip_whitespace``."""
    return f"regexp_replace({x}, '^[\\s\\x{{0b}}\\x{{a0}}]+|[\\s\\x{{0b}}\\x{{a0}}]+$', '', 'g')"


def sql_clean_name(x: str) -> str:
    """SQL for ``clean_name``."""
    kept = f"regexp_replace({sql_fold(x)}, '[^A-Za-z0-9_\\s\\x{{0b}}]', '', 'g')"
    return f"lower(replace({sql_strip(kept)}, ' ', '_'))"
