"""Column expressions that pull the file manifest out of a dataset record page.

A record page embeds its JSON record, entity-escaped, as the text of a
``<pre style="white-space: pre-wrap;">`` element, often after other ``<pre>``
elements.  Extraction is a regular expression and a JSON parse per row, both
built-in, so pages are processed where they are read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

# The first <pre> element whose style attribute is exactly
# "white-space: pre-wrap;" (other attributes allowed), and its text.
MANIFEST_BLOCK_PATTERN = r"""(?s)<pre\b[^>]*?\sstyle=(["'])white-space: pre-wrap;\1[^>]*>(.*?)</pre>"""
# HTML entities decoded in the block, in this order (ampersand last).
ENTITY_REPLACEMENTS = (("&quot;", '"'), ("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&"))

MANIFEST_FILE = StructType(
    [
        StructField("key", StringType(), True),
        StructField("size", LongType(), True),
        StructField("checksum", StringType(), True),
    ]
)
MANIFEST_SCHEMA = StructType(
    [
        StructField("metadata", StructType([StructField("version", StringType(), True)]), True),
        StructField("files", ArrayType(MANIFEST_FILE), True),
    ]
)


def manifest_text(html: Column | str) -> Column:
    """Decoded text of the page's manifest block; NULL when the page has none."""
    html = F.col(html) if isinstance(html, str) else html
    block = F.regexp_extract(html, MANIFEST_BLOCK_PATTERN, 2)
    found = F.regexp_like(html, F.lit(MANIFEST_BLOCK_PATTERN))
    text = block
    for entity, char in ENTITY_REPLACEMENTS:
        text = F.replace(text, F.lit(entity), F.lit(char))
    return F.when(found, text)


def parse_manifest(text: Column | str) -> Column:
    """The manifest as ``struct<metadata: struct<version>, files: array<...>>``.

    Text that is not one JSON object, and nothing after it, gives NULL, so
    pages without a valid manifest yield no files.
    """
    text = F.col(text) if isinstance(text, str) else text
    # An object of our own after the text shows whether the text ended where it should.
    marked = F.concat(F.lit("["), text, F.lit(', {"last": true}]'))
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    listed = F.from_json(marked, ArrayType(StructType(MANIFEST_SCHEMA.fields + [StructField("last", BooleanType(), True)])), strict)
    manifest = F.get(listed, 0)
    whole = (F.size(listed) == 2) & F.get(listed, 1)["last"] & manifest.isNotNull()
    return F.when(whole, F.struct(*(manifest[name].alias(name) for name in MANIFEST_SCHEMA.fieldNames())))
