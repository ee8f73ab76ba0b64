"""Column expressions that extract language signals from a web page's HTML and URL."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every pattern also terminates at end of input, so unclosed tags cannot cause quadratic matching time.
_BOILERPLATE_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer|aside)\b.*?(?:</\1\s*>|\z)"
)
_TAG_OR_ENTITY_PATTERN = r"<[/!?a-zA-Z][^>]*+>?|&#?\w{1,10};"
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
# Handles the second-level domains used by country-code registries, as in example.co.uk.
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"


def extract_visible_text(html: Column) -> Column:
    """Strip tags, entities, scripts, styles, comments and site boilerplate such as menus and footers."""
    return F.regexp_replace(
        F.regexp_replace(html, _BOILERPLATE_PATTERN, " "), _TAG_OR_ENTITY_PATTERN, " "
    )


def extract_declared_language(html: Column) -> Column:
    """Return the language code declared in the markup, without its region subtag, or null if there is none."""
    return F.lower(
        F.coalesce(
            *[
                _extract_first_match(html, pattern)
                for pattern in _LANGUAGE_DECLARATION_PATTERNS
            ]
        )
    )


def extract_host(url: Column) -> Column:
    return _extract_first_match(F.lower(url), _HOST_PATTERN)


def extract_domain(host_name: Column) -> Column:
    """Return the registered domain of a host name, or null if it has no dot."""
    return _extract_first_match(host_name, _DOMAIN_PATTERN)


def extract_suffix(host_name: Column) -> Column:
    """Return the top-level domain of a host name, or null if it has no dot or is an IP address."""
    return _extract_first_match(host_name, r"\.([^.0-9][^.]*)$")


def _extract_first_match(text: Column, pattern: str) -> Column:
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)
