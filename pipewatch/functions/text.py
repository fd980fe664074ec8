"""Column functions on log text: line cleaning, header and field patterns, word
tokens, level normalisation and message templates.  All are built-in Spark
expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A header line: date, a space or 'T', time, then a comma (Java regex).
HEADER_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2},"

# Level words a parsed header may carry, in any case.
LEVEL_WORDS = ("TRACE", "DEBUG", "INFO", "NOTICE", "WARN", "WARNING", "ERR", "ERROR",
               "CRIT", "CRITICAL", "FATAL", "SEVERE", "ALERT", "EMERG", "EMERGENCY")

# Field capture over a whole record: date, digits after the comma, level word, rest.
FIELDS_PATTERN = (
    r"(?s)^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}),(\d+) "
    r"((?i:TRACE|DEBUG|INFO|NOTICE|WARN(?:ING)?|ERR(?:OR)?|CRIT(?:ICAL)?|FATAL|SEVERE|"
    r"ALERT|EMERG(?:ENCY)?)) (.*)"
)

# A header with date, time and milliseconds, whatever follows.
TIMESTAMP_MILLIS_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d+"

# A word token: runs of letters, digits and '_'; one '.', ':' or apostrophe between
# two letters, or one '.', ',', ';' or apostrophe between two digits, joins runs.
TOKEN_PATTERN = (
    r"[\p{L}\p{N}_]+(?:(?:(?<=\p{L})[.:'](?=\p{L})|(?<=\p{N})[.,;'](?=\p{N}))"
    r"[\p{L}\p{N}_]+)*"
)

# Levels counted as errors once normalised.
ERROR_LEVELS = ("ERROR", "FATAL", "SEVERE", "CRITICAL")
# Raw level words counted as errors after upper-casing and trimming.
RAW_ERROR_LEVELS = ("ERROR", "ERR", "FATAL", "SEVERE", "CRITICAL")


def clean_line(line: Column, line_no: Column) -> Column:
    """Drop one trailing carriage return, and a leading byte-order mark on line 1."""
    no_cr = F.when(F.endswith(line, F.lit("\r")), F.left(line, F.length(line) - 1)).otherwise(line)
    return F.when(line_no == 1, F.regexp_replace(no_cr, "^﻿", "")).otherwise(no_cr)


def is_header(line: Column) -> Column:
    return F.coalesce(line.rlike(HEADER_PATTERN), F.lit(False))


def starts_with_header(line: Column, line_no: Column) -> Column:
    """Whether a line as delivered is a header.  Only its start is read: a header's pattern
    is 20 characters long, after at most one byte-order mark."""
    return is_header(clean_line(F.left(line, F.lit(21)), line_no))


def tokens(text: Column) -> Column:
    """Lower-cased word tokens of ``text`` (null stays null)."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def _plain_word(term: str) -> bool:
    return bool(term) and all(c.isalnum() or c == "_" for c in term)


def token_regex(term: str) -> str:
    """A case-insensitive pattern that finds ``term`` only where it is a whole token:
    no word character next to it, and no joining punctuation that would extend it
    (a '.', ':' or apostrophe followed by a letter, or a '.', ',', ';' or apostrophe
    followed by a digit, on the side where the term has a letter or digit)."""
    before = [r"(?<![\p{L}\p{N}_])"]
    after = [r"(?![\p{L}\p{N}_])"]
    first, last = term[0], term[-1]
    if first.isalpha():
        before.append(r"(?<!\p{L}[.:'])")
    if first.isdigit():
        before.append(r"(?<!\p{N}[.,;'])")
    if last.isalpha():
        after.append(r"(?![.:']\p{L})")
    if last.isdigit():
        after.append(r"(?![.,;']\p{N})")
    return "(?iu)" + "".join(before) + r"\Q" + term + r"\E" + "".join(after)


def has_token(text: Column, term: str) -> Column:
    """True when ``text`` has a token equal to ``term`` ignoring case; null text is false.

    For a plain word one regex scan with token boundaries answers it, without
    copying or splitting the text; other terms are compared against the token list.
    """
    if _plain_word(term):
        return F.coalesce(text.rlike(token_regex(term)), F.lit(False))
    t = term.lower()
    return F.coalesce(F.lower(text).contains(t) & F.array_contains(tokens(text), t),
                      F.lit(False))


def contains_text(text: Column, needle: str) -> Column:
    """Case-sensitive substring test; null text is false."""
    return F.coalesce(text.contains(needle), F.lit(False))


def normalize_level(loglevel: Column) -> Column:
    """Upper-cased, trimmed level with ERR as ERROR and WARNING as WARN; null stays null."""
    up = F.upper(F.trim(loglevel))
    return (F.when(up == "ERR", F.lit("ERROR"))
            .when(up == "WARNING", F.lit("WARN"))
            .otherwise(up))


def is_error_level(loglevel: Column) -> Column:
    """Whether a raw level word names an error (ERROR, ERR, FATAL, SEVERE, CRITICAL)."""
    return F.coalesce(F.upper(F.trim(loglevel)).isin(*RAW_ERROR_LEVELS), F.lit(False))


def first_line(text: Column) -> Column:
    return F.substring_index(text, "\n", 1)


def message_template(syslog_message: Column) -> Column:
    """First line with each run of hex digits that holds a digit replaced by '<*>', trimmed."""
    masked = F.regexp_replace(first_line(syslog_message),
                              r"(?<![0-9A-Fa-f])[0-9A-Fa-f]*[0-9][0-9A-Fa-f]*(?![0-9A-Fa-f])",
                              "<*>")
    return F.trim(masked)
