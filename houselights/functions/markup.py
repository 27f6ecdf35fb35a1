"""HTML parsing expressions.

Flat elements (scripts, images) are extracted with regular expressions in the JVM. Nesting, quoting
and entities need a real parser, so :func:`elements` runs ``html.parser`` in an Arrow UDF.
The UDF only lists elements: filtering, pairing and reshaping them is left to Spark.
"""

import sys
from collections import Counter
from collections.abc import Collection
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    arrow_udf,
    get,
    lit,
    regexp_extract_all,
    split,
)

from houselights.functions.text import ColumnOrName

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The HTML elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

_COMMENT = r"<!--.*?(?:-->|\z)"
_REST_OF_TAG = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>"""
_SCRIPT = rf"<script(?=[\s/>]){_REST_OF_TAG}(.*?)(?:</script(?=[\s/>])|\z)"
_STYLE = r"<style(?=[\s/>]).*?(?:</style(?=[\s/>])|\z)"
_IMAGE = rf"(<img(?=[\s/>]){_REST_OF_TAG})"
_MARKUP = f"(?is){_COMMENT}|{_SCRIPT}|{_STYLE}|{_IMAGE}|<[a-z]{_REST_OF_TAG}"

_ELEMENTS_DDL = (
    "array<struct<tag string, attributes map<string, string>, text string,"
    " inside array<struct<selector string, element_no int>>>>"
)
_ANCESTOR_TYPE = pa.struct({"selector": pa.string(), "element_no": pa.int32()})
_ELEMENT_TYPE = pa.struct(
    {
        "tag": pa.string(),
        "attributes": pa.map_(pa.string(), pa.string()),
        "text": pa.string(),
        "inside": pa.list_(_ANCESTOR_TYPE),
    }
)


def find_script_containing(html: ColumnOrName, marker: str) -> Column:
    """Return the text of the first script element containing `marker`, or null if none does."""
    scripts = regexp_extract_all(html, lit(_MARKUP), 1)
    return get(F.filter(scripts, lambda script: script.contains(marker)), 0)


def extract_image_tags(html: ColumnOrName) -> Column:
    """Concatenate a page's ``img`` tags, ignoring those in comments, scripts and attributes."""
    return array_join(regexp_extract_all(html, lit(_MARKUP), 2), "")


def get_classes(attributes: Column) -> Column:
    """Split the ``class`` attribute into an array of class names."""
    return split(attributes["class"], r"\s+")


def has_class(attributes: Column, class_name: str) -> Column:
    """Return whether the ``class`` attribute includes `class_name`."""
    return array_contains(get_classes(attributes), class_name)


class _ElementParser(HTMLParser):
    """Collects the matching elements of one page, each with its matching ancestors."""

    def __init__(self, wanted: frozenset[str], ancestor_selectors: frozenset[str]):
        super().__init__()
        self.wanted = wanted
        self.landmarks = ancestor_selectors
        self.found, self.pieces, self.stack = [], [], []
        self.open_tags = Counter()
        self.inside = ()
        self.element_no = 0

    def handle_starttag(self, tag, attrs):
        attributes = dict(reversed(attrs))
        selectors = {tag, f"#{attributes.get('id')}"}
        for name in (attributes.get("class") or "").split():
            selectors.update((f".{name}", f"{tag}.{name}"))
        element = None
        if selectors & self.wanted:
            element = {
                "tag": tag,
                "attributes": attributes,
                "text": "",
                "inside": self.inside,
            }
            self.found.append(element)
        if tag not in _VOID_TAGS:
            self.element_no += 1
            self.open_tags[tag] += 1
            self.stack.append((tag, element, len(self.pieces), self.inside))
            self.inside += tuple(
                (name, self.element_no) for name in selectors & self.landmarks
            )

    def handle_endtag(self, tag):
        if self.open_tags[tag]:
            while self._close_innermost() != tag:
                continue

    def handle_data(self, data):
        self.pieces.append(data)

    def parse_marked_section(self, i, report=True):
        """Skip ``<![...>`` as browsers do; some Python versions raise on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def _close_innermost(self) -> str:
        tag, element, text_start, self.inside = self.stack.pop()
        self.open_tags[tag] -= 1
        if element:
            element["text"] = "".join(self.pieces[text_start:])
        return tag

    def read(self, page: str) -> list[dict]:
        self.feed(page)
        self.close()
        while self.stack:
            self._close_innermost()
        return self.found


def elements(
    html: ColumnOrName,
    wanted: Collection[str],
    ancestor_selectors: Collection[str] = (),
) -> Column:
    """Return the elements of a page that match any `wanted` selector, in document order.

    A selector is ``tag``, ``#id``, ``.class`` or ``tag.class``. Each element is a struct of its
    ``tag``, ``attributes``, ``text`` content, and ``inside``: the ancestors that match any of
    `ancestor_selectors`, outermost first, each as ``selector`` and ``element_no``.
    """
    wanted, ancestor_selectors = frozenset(wanted), frozenset(ancestor_selectors)

    @arrow_udf(_ELEMENTS_DDL)
    def list_elements(pages: pa.Array) -> pa.Array:
        parsed = [
            _ElementParser(wanted, ancestor_selectors).read(page.as_py() or "")
            for page in pages
        ]
        return pa.array(parsed, pa.list_(_ELEMENT_TYPE))

    # Marked nondeterministic only so the optimizer doesn't duplicate the UDF in downstream filters.
    return list_elements.asNondeterministic()(html)
