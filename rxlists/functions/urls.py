"""URL resolution and link version extraction."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    when,
)

from rxlists.functions.binding import let

_SCHEME = r"\A[A-Za-z][A-Za-z0-9+.-]*:"
_ORIGIN = rf"{_SCHEME}(?://[^/?#]*+)?+"
_ORIGIN_PATH_REST = rf"(?s)({_ORIGIN})([^?#]*)(.*)"


def resolve_href(url: Column, href: Column) -> Column:
    """Resolve ``href`` against the page's ``url`` as in RFC 3986, section 5.2.

    Nothing is percent-encoded or decoded. If ``url`` has no scheme, ``href`` is returned unchanged.
    """

    def prepend_base(base_pattern: str, separator: str = "") -> Column:
        return concat(regexp_extract(url, base_pattern, 0), lit(separator), href)

    absolute_url = (
        when(href.rlike(_SCHEME), href)
        .when(href.startswith("//"), prepend_base(_SCHEME))
        .when(href.startswith("/"), prepend_base(_ORIGIN))
        .when(url.rlike(rf"{_SCHEME}//[^/?#]*+(?!/)"), prepend_base(_ORIGIN, "/"))
        .otherwise(prepend_base(rf"{_ORIGIN}(?:[^?#]*/)?"))
    )
    return (
        when(~url.rlike(_SCHEME), href)
        .when(href.startswith("?"), prepend_base(r"\A[^?#]*"))
        .when(href.rlike(r"\A(#|\z)"), prepend_base(r"\A[^#]*"))
        .otherwise(let(absolute_url, _remove_dot_segments))
    )


def link_version(link_url: Column | str) -> Column:
    """Return a link's version key: the text after the last ``/``, including query and fragment."""
    return substring_index(link_url, "/", -1)


def _remove_dot_segments(url: Column) -> Column:
    origin, path, suffix = (
        regexp_extract(url, _ORIGIN_PATH_REST, group) for group in (1, 2, 3)
    )

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "/..", regexp_replace(acc, r"/?[^/]*\z", ""))
            .when(segment == "/.", acc)
            .otherwise(concat(acc, segment))
        )

    path = regexp_replace(path, r"\A(?:\.\.?(?:/|\z))++", "")
    path = regexp_replace(path, r"(/\.\.?)\z", "$1/")
    segments = regexp_extract_all(path, lit("/[^/]*|[^/]+"), 0)
    resolved = concat(origin, aggregate(segments, lit(""), apply_segment), suffix)
    return when(url.rlike(r"[/:]\.\.?(?![^/?#])"), resolved).otherwise(url)
