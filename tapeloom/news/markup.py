"""XML preprocessing for Spark's parser, which does not support DTDs and leaves child tags in mixed content."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# CDATA sections, comments and processing instructions, whose contents are not parsed as markup.
UNPARSED_SECTION = r"<!\[CDATA\[.*?\]\]>|<!--.*?-->|<\?.*?\?>"

_QUOTED = r""""[^"]*+"|'[^']*+'"""
_INTERNAL_SUBSET = rf"""\[(?:[^\]"'<]++|{UNPARSED_SECTION}|{_QUOTED}|<)*+\]"""
_DOCTYPE = rf"""(?s)\A((?:\s++|{UNPARSED_SECTION})*+)(<!DOCTYPE(?:[^\[>"']++|{_QUOTED}|{_INTERNAL_SUBSET})*+>)"""
_ENTITY = r"""(?s)<!--.*?-->|<!ENTITY\s+([^\s%]+)\s+(["'])(.*?)\2"""
_TAG_END = rf"""(?:[^>"']++|{_QUOTED})*+>"""
_TITLE_START = rf"<title(?=[\s>]){_TAG_END}(?<!/>)"
_TITLE = rf"{_TITLE_START}(?:[^<]++|{UNPARSED_SECTION}|<(?!/title\s*>))*+</title\s*>"
_TITLE_WITH_CHILD = rf"(?s){_TITLE_START}(?:[^<]++|{UNPARSED_SECTION})*+<[^/]"
_CHILD_TAG = rf"(?s)({UNPARSED_SECTION})|<(?!/?title[\s>]){_TAG_END}"
# Guards against entity expansion attacks: entities that would grow a document by more than this are left unresolved,
# so the parser rejects the document.
_MAX_ENTITY_EXPANSION_CHARS = 2**23


def strip_doctype(document: Column) -> Column:
    """Remove the DOCTYPE declaration and expand its internal entities. External entities are never fetched."""
    body = F.regexp_replace(document, _DOCTYPE, "$1")
    declarations = F.regexp_extract(document, _DOCTYPE, 2)
    names, values = (
        F.regexp_extract_all(declarations, F.lit(_ENTITY), group) for group in (1, 3)
    )
    entities = F.zip_with(
        names,
        values,
        lambda name, value: F.array(F.concat(F.lit("&"), name, F.lit(";")), value),
    )

    def expand_entity(tokens: Column, entity: Column) -> Column:
        def resolve(token: Column) -> Column:
            return F.when(token.startswith("<!"), token).otherwise(
                F.replace(token, entity[0], entity[1])
            )

        text = F.array_join(tokens, "")
        ref_count = (F.length(text) - F.length(F.replace(text, entity[0]))) / F.length(
            entity[0]
        )
        within_limit = (
            F.length(text) + ref_count * F.length(entity[1])
            <= F.length(document) + _MAX_ENTITY_EXPANSION_CHARS
        )
        return F.when(
            within_limit & (entity[0] != "&;"), F.transform(tokens, resolve)
        ).otherwise(tokens)

    # Expand in both directions, since an entity may reference one declared before or after it.
    expanded = F.aggregate(
        F.concat(entities, F.reverse(entities)), _tokenize(body), expand_entity
    )
    return F.when(~document.contains("<!DOCTYPE"), document).otherwise(
        F.array_join(expanded, "")
    )


def has_markup_in_titles(document: Column) -> Column:
    """Return whether any ``title`` element has a child element."""
    return document.rlike(_TITLE_WITH_CHILD)


def strip_title_markup(document: Column) -> Column:
    """Remove tags nested inside ``title`` elements, keeping their text."""

    def strip_child_tags(token: Column) -> Column:
        return F.when(
            token.startswith("<title"), F.regexp_replace(token, _CHILD_TAG, "$1")
        ).otherwise(token)

    return F.array_join(F.transform(_tokenize(document, _TITLE), strip_child_tags), "")


def _tokenize(document: Column, *patterns: str) -> Column:
    """Tokenize the document, keeping each unparsed section and each match of ``patterns`` as a single token."""
    return F.regexp_extract_all(
        document,
        F.lit("(?s)" + "|".join([UNPARSED_SECTION, *patterns, "[^<]++", "<"])),
        0,
    )
