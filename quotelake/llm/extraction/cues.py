"""Encode the semantic cues in an HTML element's tag and attributes as a bitmask."""

import re

# HTML tags grouped by semantic role.
_CUE_TAGS = {
    "article": "article",
    "main": "main",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table",
    "quotation": "blockquote pre figure",
    "nav_tag": "nav menu",
    "header_tag": "header",
    "footer_tag": "footer",
    "aside_tag": "aside dialog",
    "form_tag": "form fieldset search",
    "control": "input button select textarea",
}

# Common keywords in class, id and role attributes, grouped by the page section they indicate.
CUE_KEYWORDS = {
    "content": "article content post entry story main text body prose blog news",
    "menu": "nav navbar navigation menu topnav mainnav subnav breadcrumb breadcrumbs crumbs "
    "pagination pager toolbar links skip toc tabs",
    "header": "header masthead topbar logo brand branding hdr head top",
    "footer": "footer foot ftr copyright legal colophon contentinfo imprint bottom",
    "sidebar": "sidebar side aside rail widget widgets related recommended popular trending "
    "complementary teaser",
    "notice": "cookie cookies consent gdpr notice alert alertdialog popup modal overlay dialog "
    "disclaimer paywall notification privacy",
    "advert": "ad ads advert adverts advertisement advertising adslot adbox adsense adsbygoogle "
    "banner sponsor sponsored promo promotion",
    "form": "form newsletter subscribe subscription signup login search cta",
    "comments": "comment comments commentlist reply replies respond responses discussion disqus "
    "thread feedback",
    "extras": "share sharing social tags byline meta author",
}

CUE_BITS = {
    name: 1 << bit
    for bit, name in enumerate([*_CUE_TAGS, *CUE_KEYWORDS, "hidden", "text"])
}
BOILERPLATE_TAG_MASK = sum(
    bit for name, bit in CUE_BITS.items() if name.endswith("_tag")
)
BOILERPLATE_MASK = (
    BOILERPLATE_TAG_MASK
    | CUE_BITS["hidden"]
    | sum(CUE_BITS[name] for name in CUE_KEYWORDS if name != "content")
)

_CUE_BY_TAG = {
    tag: CUE_BITS[name] for name, tags in _CUE_TAGS.items() for tag in tags.split()
}
_CUE_BY_KEYWORD = {
    word: CUE_BITS[name]
    for name, words in CUE_KEYWORDS.items()
    for word in words.split()
}
_NAMING_ATTRIBUTES = {"class", "id", "role", "itemprop", "aria-label"}
# Heading ids are usually generated from the heading text, so they do not indicate a role.
_HEADING_MASK = CUE_BITS["title"] | CUE_BITS["heading"]
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def extract_cues(tag: str, attributes: list[tuple[str, str | None]]) -> int:
    cues = _CUE_BY_TAG.get(tag, 0)
    for name, value in attributes:
        if (
            name == "hidden"
            or name == "style"
            and _HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            cues |= CUE_BITS["hidden"]
        elif name in _NAMING_ATTRIBUTES and not (name == "id" and cues & _HEADING_MASK):
            for word in _WORD_PATTERN.findall(value or ""):
                cues |= _CUE_BY_KEYWORD.get(word.lower(), 0)
    return cues
