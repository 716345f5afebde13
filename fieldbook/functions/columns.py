"""Column -> Column helpers.

Every helper returns a native Spark expression: no Python runs per row.
Three notions of "blank" occur in the data and each rule names the one it
uses, so they are kept apart here:

* ``is_empty``: null or the empty string;
* ``is_blank``: null, empty or a single space (how the portal leaves cells);
* ``is_white``: null or white space only (how people leave spreadsheet cells).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "col_or", "is_empty", "is_blank", "is_white", "blank_to_null", "empty_to_null", "white_to_null",
    "not_true", "is_true", "match_key", "column_id", "TYPE_LABELS", "type_label", "is_dictionary_file",
    "clean_file_name", "file_name_from_url", "file_kind", "base_name", "capitalize", "name_from_email",
    "ascii_only", "from_epoch_seconds", "from_epoch_millis", "parse_iso_time", "to_minute",
    "percent", "first_non_blank", "string_or_blank", "bool_or_false", "date_stamp", "slug", "packet_name",
    "upload_name", "fill_template", "dataset_page_url",
]


def col_or(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_empty(c: Column | str) -> Column:
    """Null or ''."""
    c = col_or(c)
    return c.isNull() | (c == F.lit(""))


def is_blank(c: Column | str) -> Column:
    """Null, '' or a single space."""
    c = col_or(c)
    return c.isNull() | c.isin("", " ")


def is_white(c: Column | str) -> Column:
    """Null or white space only."""
    c = col_or(c)
    return c.isNull() | c.rlike(r"^\s*$")


def empty_to_null(c: Column | str) -> Column:
    c = col_or(c)
    return F.when(~is_empty(c), c)


def blank_to_null(c: Column | str) -> Column:
    c = col_or(c)
    return F.when(~is_blank(c), c)


def white_to_null(c: Column | str) -> Column:
    c = col_or(c)
    return F.when(~is_white(c), c)


def is_true(c: Column | str) -> Column:
    """True only for a true flag; null counts as false."""
    return F.coalesce(col_or(c), F.lit(False))


def not_true(c: Column | str) -> Column:
    return ~is_true(c)


def match_key(c: Column | str) -> Column:
    """Lower-cased with outer white space removed; the key names are matched on."""
    return F.lower(F.regexp_replace(col_or(c), r"^\s+|\s+$", ""))


def column_id(dataset: Column | str, api_name: Column | str) -> Column:
    """A field's id: dataset id, '_', API name."""
    return F.concat(col_or(dataset), F.lit("_"), col_or(api_name))


# The portal's fixed labels for render types, as it publishes them; any other
# type, and null, has no label.
TYPE_LABELS = {
    "text": "text",
    "url": "text",
    "html": "text",
    "drop_down_list": "text",
    "phone": "text",
    "number": "numeric",
    "money": "numeric",
    "percent": "numeric",
    "calendar_date": "timestamp",
    "date": "timestamp",
    "checkbox": "boolean",
    "document": "blob",
    "photo": "blob",
    "location": "geometry: point",
    "point": "geometry: point",
    "line": "geometry: line",
    "multiline": "geometry: multiline",
    "polygon": "geometry: polygon",
    "multipolygon": "geometry: multipolygon",
    "multipoint": "geometry: multipoint",
}


def type_label(c: Column | str) -> Column:
    """Label of a render type by :data:`TYPE_LABELS`; unknown or null gives null."""
    pairs = [x for k, v in TYPE_LABELS.items() for x in (F.lit(k), F.lit(v))]
    return F.try_element_at(F.create_map(*pairs), F.coalesce(col_or(c), F.lit("\u0000")))


def is_dictionary_file(c: Column | str) -> Column:
    """A file name containing 'datadict' in any case; null gives false."""
    return F.coalesce(F.lower(col_or(c)).contains("datadict"), F.lit(False))


def clean_file_name(c: Column | str) -> Column:
    """Backslashes shown as '|'."""
    return F.translate(col_or(c), "\\", "|")


def file_name_from_url(c: Column | str) -> Column:
    """Text after the first '&filename=', null when absent."""
    c = col_or(c)
    marker = "&filename="
    pos = F.instr(c, marker)
    return F.when(pos > 0, c.substr(pos + F.lit(len(marker)), F.lit(1 << 30)))


def file_kind(url: Column | str) -> Column:
    """'xlsx' when the URL holds 'xlsx' after any character, else 'pdf' likewise, else 'other' (case-sensitive)."""
    url = col_or(url)
    return (
        F.when(url.rlike(".xlsx"), F.lit("xlsx"))
        .when(url.rlike(".pdf"), F.lit("pdf"))
        .otherwise(F.lit("other"))
    )


def base_name(c: Column | str) -> Column:
    """Last '/'-separated segment of a path."""
    return F.substring_index(col_or(c), "/", -1)


def capitalize(c: Column | str) -> Column:
    """First character upper-case, the rest lower-case."""
    c = col_or(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(c.substr(F.lit(2), F.lit(1 << 30))))


def name_from_email(c: Column | str) -> Column:
    """'Jane Doe' from 'jane.doe@host': the first two dot-parts of the mailbox, capitalised."""
    local = F.split(F.substring_index(col_or(c), "@", 1), r"\.")
    first = capitalize(F.try_element_at(local, F.lit(1)))
    second = F.try_element_at(local, F.lit(2))
    return F.when(second.isNull(), first).otherwise(F.concat(first, F.lit(" "), capitalize(second)))


def ascii_only(c: Column | str) -> Column:
    """Drops every non-ASCII character."""
    return F.regexp_replace(col_or(c), r"[^\x00-\x7F]", "")


def from_epoch_seconds(c: Column | str) -> Column:
    return F.timestamp_seconds(col_or(c))


def from_epoch_millis(c: Column | str) -> Column:
    return F.timestamp_millis(col_or(c))


ISO_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z?$"


def parse_iso_time(c: Column | str) -> Column:
    """ISO time with or without fractional seconds and 'Z', read as UTC; anything else is null."""
    c = col_or(c)
    return F.when(c.rlike(ISO_TIME), F.try_to_timestamp(F.regexp_replace(c, "Z$", ""), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]")))


def to_minute(c: Column | str) -> Column:
    return F.date_trunc("minute", col_or(c))


def percent(done: Column | str, total: Column | str) -> Column:
    """100 * done / total rounded half up to 2 places, in integer arithmetic; 0 when total is 0."""
    done, total = col_or(done).cast("long"), col_or(total).cast("long")
    hundredths = F.when(total > 0, F.floor((done * 20000 + total) / (total * 2)))
    return F.coalesce(hundredths / F.lit(100.0), F.lit(0.0))


def first_non_blank(*cs: Column | str) -> Column:
    """The first argument that is not null or ''; '' when all are."""
    return F.coalesce(*[empty_to_null(c) for c in cs], F.lit(""))


def string_or_blank(c: Column | str) -> Column:
    return F.coalesce(col_or(c), F.lit(""))


def bool_or_false(c: Column | str) -> Column:
    return F.coalesce(col_or(c), F.lit(False))


def date_stamp(as_of, fmt: str) -> Column:
    """A run time as text, e.g. ``yyyy_MM_dd_`` for packet names."""
    return F.date_format(F.lit(as_of).cast("timestamp"), fmt)


def slug(c: Column | str) -> Column:
    """Lower case with spaces as '_', for job and file names."""
    return F.regexp_replace(F.lower(col_or(c)), " ", "_")


def packet_name(first: Column | str, last: Column | str, as_of) -> Column:
    """``data_dictionary_{first}_{last}_{yyyy_MM_dd}_.xlsx``."""
    return F.concat(F.lit("data_dictionary_"), col_or(first), F.lit("_"), col_or(last), F.lit("_"),
                    date_stamp(as_of, "yyyy_MM_dd"), F.lit("_.xlsx"))


def upload_name(file_id: Column | str, filename: Column | str) -> Column:
    """The landed name of a form upload: ``{id}_{filename}``."""
    return F.concat(col_or(file_id), F.lit("_"), col_or(filename))


def fill_template(template: str, *cs: Column | str) -> Column:
    """Positional ``%s`` substitution."""
    return F.format_string(template, *[col_or(c) for c in cs])


def dataset_page_url(base_url: str, dataset_id: Column | str) -> Column:
    """``https://{base}/d/{id}``."""
    return F.concat(F.lit(f"https://{base_url}/d/"), col_or(dataset_id))
