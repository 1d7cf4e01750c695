"""Column expressions that turn indicator metadata into codebook text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A detail-on-demand link looks like "[words](#dod:key)".  Removal runs from the
# first "(#dod:" of a line to the last ")" on that line, as greedy matching does.
DETAIL_LINK_MARK = "(#dod:"
_GREEDY_LINK = r"\(#dod:[^\n]*\)"
_LAZY_LINK = r"\(#dod:[^)\n]*\)"


def strip_detail_links(text: Column, greedy: bool = True) -> Column:
    """Remove detail-on-demand links and then every square bracket, keeping the linked words.

    Text without a link is returned unchanged (brackets included).  With
    ``greedy=True`` words between two links on one line are removed too, which
    is how the published codebooks have always been rendered.
    """
    pattern = _GREEDY_LINK if greedy else _LAZY_LINK
    stripped = F.translate(F.regexp_replace(text, pattern, ""), "[]", "")
    return F.when(text.contains(DETAIL_LINK_MARK), stripped).otherwise(text)


def describe_indicator(title_public: Column, title: Column, short: Column) -> Column:
    """One-line description: public title (kept even when empty) or title, then " - short".

    Link stripping applies to the whole line, and only when a short description
    was appended.
    """
    head = F.coalesce(title_public, title)
    has_short = short.isNotNull() & (short != "")
    return F.when(has_short, strip_detail_links(F.concat(head, F.lit(" - "), short))).otherwise(head)


def default_unit(unit: Column) -> Column:
    """A missing unit is published as an empty string."""
    return F.coalesce(unit, F.lit(""))


def _present(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def source_label(origin: Column) -> Column:
    """Readable label of one origin struct.

    The attribution when present, else "producer - title (year)" with the
    snapshot title as fallback and the publication date cut at its first "-".
    A present URL is appended as " [url]".  Empty strings count as missing; the
    label is NULL when neither form can be built.
    """
    title = F.coalesce(_present(origin["title"]), _present(origin["title_snapshot"]))
    date = _present(origin["date_published"])
    built = F.concat(
        _present(origin["producer"]), F.lit(" - "), title,
        F.lit(" ("), F.substring_index(date, "-", 1), F.lit(")"),
    )
    base = F.coalesce(_present(origin["attribution"]), built)
    url = _present(origin["url_main"])
    return F.when(url.isNull(), base).otherwise(F.concat(base, F.lit(" ["), url, F.lit("]")))


def distinct_sources(origins: Column) -> Column:
    """Non-null labels of an origin array, each once in first-seen order, joined by "; "."""
    labels = F.filter(F.transform(origins, source_label), lambda x: x.isNotNull())
    return F.coalesce(F.array_join(F.array_distinct(labels), "; "), F.lit(""))
