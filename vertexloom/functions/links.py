"""Link extraction from article bodies.

A body is one XML document.  Every ``target`` element that is a direct child
of a ``link`` element (at any depth, the root included) is one link, and the
link text is the target's whole text content: nested markup text included,
entities decoded, nothing trimmed, ``''`` for an empty target.  Elements count by
their local names, whatever their namespace and even if its prefix is not
declared.  A body that is
not well-formed (an undeclared entity such as ``&nbsp;`` included) yields no
links and is flagged as malformed, so the article stays in the graph with no
out-links.

Spark's ``xpath`` functions cannot do this: they throw on malformed input,
cut text at nested markup and drop empty targets.  The extractor therefore
runs as an Arrow-batched pandas UDF over the standard library's expat parser;
it is a small per-row helper inside an otherwise JVM-side plan.  The parser
never fetches external entities.
"""

from __future__ import annotations

from xml.parsers import expat

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINKS_TYPE = T.StructType(
    [
        T.StructField("links", T.ArrayType(T.StringType(), containsNull=False), False),
        T.StructField("malformed", T.BooleanType(), False),
    ]
)


def links_of(body: str | None) -> tuple[list[str], bool]:
    """Links of one body and whether the body is malformed (pure Python)."""
    if body is None:
        return [], False
    open_elements: list[tuple[str, int]] = []  # local name, place in the document
    open_targets: list[tuple[int, int, list[str]]] = []  # place of the link, own place, text so far
    found: list[tuple[int, int, list[str]]] = []
    seen = 0

    def start(name: str, _: dict[str, str]) -> None:
        nonlocal seen
        name, seen = name.rpartition(":")[2], seen + 1
        if name == "target" and open_elements and open_elements[-1][0] == "link":
            open_targets.append((open_elements[-1][1], seen, []))
            found.append(open_targets[-1])
        open_elements.append((name, seen))

    def end(_: str) -> None:
        _, place = open_elements.pop()
        if open_targets and open_targets[-1][1] == place:
            open_targets.pop()

    def text(data: str) -> None:
        for target in open_targets:
            target[2].append(data)

    def other(data: str) -> None:
        if data.startswith("&"):  # an entity without a known text, as external ones are
            raise expat.ExpatError(f"undefined entity {data}")

    # Without a namespace separator the parser leaves prefixes in the names.
    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = start, end, text
    parser.DefaultHandlerExpand = other
    try:
        parser.Parse(body, True)
    except expat.ExpatError:
        return [], True
    return ["".join(parts) for _, _, parts in sorted(found)], False


@F.pandas_udf(LINKS_TYPE)
def _extract_links(bodies: pd.Series) -> pd.DataFrame:
    links: list[list[str]] = []
    malformed: list[bool] = []
    for body in bodies:
        found, bad = links_of(None if body is None or body is pd.NA else body)
        links.append(found)
        malformed.append(bad)
    return pd.DataFrame({"links": links, "malformed": malformed})


def extract_links(body: Column) -> Column:
    """``struct<links: array<string>, malformed: boolean>`` for a body column."""
    return _extract_links(body)
