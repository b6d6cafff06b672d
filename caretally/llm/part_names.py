"""Classifies HTML elements as content or boilerplate from their class, role and id attributes.

Boilerplate keywords match whole words only, so ``scandinavia`` does not match ``nav``. A keyword
that could also be a topic marks boilerplate only if the rest of the name consists of layout words:
``share-bar`` does, but ``share-price`` does not.
"""

import re

NO_HINT, CONTENT, PERIPHERY, ARTICLE_HEAD, HIDDEN, DOUBTFUL = range(6)

# Keywords commonly used to name the boilerplate around an article.
_BOILERPLATE_WORDS = (
    "adbox adsbygoogle adsense adslot advert advertisement advertising aside banner breadcrumb "
    "colophon comment complementary consent contentinfo cookie copyright crumb cta dialog "
    "disclaimer disqus footer ftr gdpr hdr header login masthead menu modal nav navi navigation "
    "newsletter overlay pager pagination paywall popup promo respond sidebar signup sponsor "
    "sponsored subscribe teaser toc toolbar topbar widget ad adv"
)
# Keywords that can name either boilerplate or an ordinary topic.
_AMBIGUOUS_WORDS = (
    "alert bottom feedback foot form head legal links meta notice popular promotion rail "
    "recommendation recommended related replies reply search share sharing side social "
    "subscription tag top trending"
)
# Keywords that name a section of a paper as often as a comment section.
_SECTION_WORDS = "discussion response"
# Keywords that only describe an element's position, shape or the items it lists.
_LAYOUT_WORDS = (
    "area article bar block box btn button container content foot global icon inline inner item "
    "label left link list main mobile page panel post primary right secondary section side site "
    "slot stories sub text tool top unit user wrap wrapper"
)


def _build_alternation(*word_lists: str) -> str:
    return f"(?:{'|'.join(' '.join(word_lists).split())})s?"


def _compile_compound_pattern(words: str) -> re.Pattern:
    prefix = _build_alternation(_LAYOUT_WORDS)
    suffix = _build_alternation(_LAYOUT_WORDS, _BOILERPLATE_WORDS)
    return re.compile(rf"\b(?:{prefix})?{_build_alternation(words)}(?:{suffix})?\b")


_PART, _TOPIC, _SECTION = map(
    _compile_compound_pattern, (_BOILERPLATE_WORDS, _AMBIGUOUS_WORDS, _SECTION_WORDS)
)
_KNOWN_WORDS_PATTERN = _compile_compound_pattern(
    f"{_BOILERPLATE_WORDS} {_AMBIGUOUS_WORDS} {_LAYOUT_WORDS}"
)
_ADVERT_PATTERN = _compile_compound_pattern(
    "ad advert advertisement promo share sponsor sponsored"
)
_CONTENT_PATTERN = re.compile(
    r"article|content|\b(?:main|post|entry|story|text|body|prose|blog)"
)
_HEADER_PATTERN = re.compile(r"\bhead(?:er|line)?\b")
# A class such as "has-sidebar" describes the layout, not the element.
_LAYOUT_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+", re.I)
_WORD_BREAK_PATTERN = re.compile(r"[^A-Za-z]+|(?<=[a-z])(?=[A-Z])")
_HEADING_TAG_PATTERN = re.compile("h[1-6]")


def get_element_hint(tag: str, attributes: dict[str, str]) -> int:
    """Return the content or boilerplate hint implied by an element's attributes.

    Heading ids are ignored and section ids are matched strictly, as both are usually just anchors.
    """
    if "hidden" in attributes:
        return HIDDEN
    names = _extract_names(attributes, "class", "role", "itemprop", "is")
    id_names = (
        [] if _HEADING_TAG_PATTERN.fullmatch(tag) else _extract_names(attributes, "id")
    )
    words = " ".join(names + id_names)
    is_content = _CONTENT_PATTERN.search(words)
    if is_content and _HEADER_PATTERN.search(words):
        return ARTICLE_HEAD
    names += [
        name
        for name in id_names
        if tag != "section" or _matches_unambiguously(_PART, name)
    ]
    if any(
        _PART.search(name) or _matches_unambiguously(_TOPIC, name) for name in names
    ):
        return PERIPHERY
    if any(pattern.search(words) for pattern in (_PART, _TOPIC, _SECTION)):
        return DOUBTFUL
    return CONTENT if is_content else NO_HINT


def is_inline_insert(attributes: dict[str, str]) -> bool:
    """Return whether a class marks an inline element as an ad, share link or screen-reader text."""
    names = _extract_names(attributes, "class")
    return any(
        name == "sr only" or _matches_unambiguously(_ADVERT_PATTERN, name)
        for name in names
    )


def _extract_names(attributes: dict[str, str], *keys: str) -> list[str]:
    """Return the names in the given attributes, each normalized to lowercase words."""
    raw_names = _LAYOUT_CLASS_PATTERN.sub(
        "", " ".join(attributes.get(key, "") for key in keys)
    )
    return [_WORD_BREAK_PATTERN.sub(" ", name).lower() for name in raw_names.split()]


def _matches_unambiguously(pattern: re.Pattern, name: str) -> bool:
    return bool(pattern.search(name)) and not _KNOWN_WORDS_PATTERN.sub("", name).strip()
