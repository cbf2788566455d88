"""Page layout analysis: locate boilerplate, article markup and the main content container."""

import re
from collections import Counter
from collections.abc import Container, Sequence

from tillhouse.llm.html_blocks import HEADING_TAGS, Block, Element

# Tags and class, id or role tokens that identify boilerplate and article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs"
    " comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer"
    " discussion disqus foot footer gdpr header login masthead menu modal nav navbar navigation"
    " newsletter notice pager pagination popup promo recommended related replies reply respond"
    " search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar"
    " widget".split()
)
_ARTICLE_TAGS = frozenset("article main".split())
_ARTICLE_NAMES = frozenset("article content entry main post story".split())
_CONTAINER_TAGS = frozenset("article body div main section td".split())
_RECORD_TAGS = frozenset("article div li".split())
# Headings that start an article's trailing sections, in English, German, French and Spanish.
_TRAILING_SECTION_PATTERN = re.compile(
    r"[\W\d]*((reader )?comments?|replies|leave a (comment|reply)|related (articles|posts|stories)"
    r"|kommentare?|commentaires?|comentarios?)[\W\d]*",
    re.IGNORECASE,
)
_MIN_ARTICLE_LENGTH = 80
_MAX_LABEL_LENGTH = 48


class Layout:
    """Per-element layout flags for a page.

    `in_article` flags article markup and `in_core` the main content container. `in_frame` flags
    boilerplate, identified by markup or by a structure resembling comments or teasers. Boilerplate
    is detected first so that a long comment thread is not selected as the main content.
    """

    def __init__(self, blocks: list[Block], elements: list[Element], title: str):
        self._blocks = blocks
        self._elements = elements
        self._title = title.casefold()
        self.in_article = self._within(
            {
                i
                for i, e in enumerate(elements)
                if e.tag in _ARTICLE_TAGS or e.names & _ARTICLE_NAMES
            }
        )
        boilerplate_roots = self._marked_frames() | self._appendices()
        self.in_frame = self._within(boilerplate_roots)
        self.has_article = any(map(self.is_marked_content, blocks))
        content_roots = self._stories()
        if secondary_roots := self._records_beside(
            content_roots
        ) | self._other_articles(content_roots):
            self.in_frame = self._within(boilerplate_roots | secondary_roots)
        self.in_core = self._within({self._core(content_roots)})

    def is_marked_content(self, block: Block) -> bool:
        return self.in_article[block.element] and not self.in_frame[block.element]

    def _marked_frames(self) -> set[int]:
        """Find elements marked as boilerplate, except wrappers of the headline and most text."""
        elements = self._elements
        lengths = self._totals(
            [(block.element, len(block.text)) for block in self._blocks]
        )
        headline_counts = self._count_tags(("h1", "main"))
        heading_counts = self._count_tags(HEADING_TAGS)
        article_counts = self._count_tags(_ARTICLE_TAGS)

        boilerplate_roots = set()
        for index, element in enumerate(elements):
            markers = (element.names & _BOILERPLATE_NAMES) | (
                {element.tag} & _BOILERPLATE_TAGS
            )
            if markers == {"header"} and self.in_article[element.parent]:
                is_article_header = elements[element.parent].tag == "article"
                if (
                    headline_counts[index]
                    or is_article_header
                    and heading_counts[index]
                ):
                    continue
            has_content = (
                headline_counts[index] or markers == {"form"} and article_counts[index]
            )
            if markers and not (has_content and 2 * lengths[index] > lengths[0]):
                boilerplate_roots.add(index)
        return boilerplate_roots

    def _appendices(self) -> set[int]:
        """Find comment and related-article sections by their subheadings.

        A section spans the subheading and its siblings up to the next heading of equal or higher rank.
        """
        section_headings = {
            block.element
            for block in self._blocks
            if self._tag(block) in HEADING_TAGS
            and self._tag(block) != "h1"
            and len(block.text) <= _MAX_LABEL_LENGTH
            and _TRAILING_SECTION_PATTERN.fullmatch(block.text)
        }
        section_elements, heading_by_parent = set(), {}
        for index, element in enumerate(self._elements if section_headings else ()):
            if index in section_headings:
                heading_by_parent[element.parent] = element.tag
            elif element.tag in HEADING_TAGS and element.tag <= heading_by_parent.get(
                element.parent, ""
            ):
                del heading_by_parent[element.parent]
            if element.parent in heading_by_parent:
                section_elements.add(index)
        return section_elements

    def _stories(self) -> set[int]:
        """Find the content roots: each headline's nearest ancestor with enough body text.

        Headlines are h1 elements or, if there are none, headings that are a prefix of the page title.
        """
        candidates = self._candidates()
        headings = [block for block in candidates if self._tag(block) in HEADING_TAGS]
        headlines = {
            block.element for block in headings if self._tag(block) == "h1"
        } or {
            block.element
            for block in headings
            if self._title.startswith(block.text.casefold())
        }
        body_blocks = [block for block in candidates if block.element not in headlines]
        lengths = self._totals(
            [(self._holder(block), _unlinked_length(block)) for block in body_blocks]
        )
        root_by_element = [0]
        for index, element in enumerate(self._elements[1:], 1):
            has_content = lengths[index] >= _MIN_ARTICLE_LENGTH
            root_by_element.append(
                index if has_content else root_by_element[element.parent]
            )
        return {root_by_element[headline] for headline in headlines}

    def _records_beside(self, content_roots: set[int]) -> set[int]:
        """Find comment-like records: similar siblings outside the content that start with a label or link."""
        elements = self._elements
        in_content = self._within(content_roots)
        outside_blocks = [
            block for block in self._candidates() if not in_content[block.element]
        ]
        if not content_roots or not outside_blocks:
            return set()
        root_counts = self._totals([(root, 1) for root in content_roots])
        block_counts = self._totals([(block.element, 1) for block in outside_blocks])
        first_blocks = {}
        for block in outside_blocks:
            index = block.element
            while not root_counts[index] and index not in first_blocks:
                first_blocks[index], index = block, elements[index].parent

        def is_label(block: Block) -> bool:
            is_short_phrase = len(
                block.text
            ) <= _MAX_LABEL_LENGTH and not block.text.endswith((".", "!", "?"))
            return (
                block.link_share > 0.7
                or is_short_phrase
                and self._tag(block) not in HEADING_TAGS
            )

        signatures = {
            index: (elements[index].parent, elements[index].tag, elements[index].names)
            for index, first_block in first_blocks.items()
            if elements[index].tag in _RECORD_TAGS
            and block_counts[index] > 1
            and is_label(first_block)
        }
        signature_counts = Counter(signatures.values())
        return {
            index
            for index, signature in signatures.items()
            if signature_counts[signature] > 1
        }

    def _other_articles(self, content_roots: set[int]) -> set[int]:
        """Find <article> elements with no content root, if another has one and enough text remains."""
        articles = [
            i for i, element in enumerate(self._elements) if element.tag == "article"
        ]
        if len(articles) < 2:
            return set()
        root_counts = self._totals([(root, 1) for root in content_roots])
        secondary = {index for index in articles if not root_counts[index]}
        in_secondary = self._within(secondary)
        main_length = sum(
            _unlinked_length(b)
            for b in self._candidates()
            if not in_secondary[b.element]
        )
        return (
            secondary
            if len(secondary) < len(articles) and main_length >= _MIN_ARTICLE_LENGTH
            else set()
        )

    def _core(self, content_roots: set[int]) -> int:
        """Return the element whose children hold the most body text, or its enclosing <article>.

        Text near a headline is weighted higher so that one long comment does not outscore the article.
        """
        elements = self._elements
        scores = [0.0] * len(elements)
        for block in self._candidates():
            container = self._holder(block)
            length = _unlinked_length(block)
            scores[container] += length
            scores[elements[container].parent] += length * (
                0.9 if container == block.element else 0.6
            )
        best_index = max(
            range(len(elements)),
            key=lambda i: scores[i] * (2 if i in content_roots else 1),
        )

        ancestor = best_index
        while ancestor and elements[ancestor].tag != "article":
            ancestor = elements[ancestor].parent
        return ancestor or best_index

    def _candidates(self) -> list[Block]:
        """Return the non-boilerplate blocks, restricted to article markup if the page has any."""
        if self.has_article:
            return list(filter(self.is_marked_content, self._blocks))
        return [block for block in self._blocks if not self.in_frame[block.element]]

    def _tag(self, block: Block) -> str:
        return self._elements[block.element].tag

    def _holder(self, block: Block) -> int:
        element = self._elements[block.element]
        return block.element if element.tag in _CONTAINER_TAGS else element.parent

    def _within(self, roots: Container[int]) -> list[bool]:
        """Return a mask of the elements in `roots` and their descendants."""
        mask = [0 in roots]
        for index, element in enumerate(self._elements[1:], 1):
            mask.append(mask[element.parent] or index in roots)
        return mask

    def _count_tags(self, tags: Container[str]) -> list[float]:
        return self._totals(
            [(i, 1) for i, e in enumerate(self._elements) if e.tag in tags]
        )

    def _totals(self, element_values: Sequence[tuple[int, float]]) -> list[float]:
        """Sum the given values over each element's subtree, including the element itself."""
        sums = [0.0] * len(self._elements)
        for index, value in element_values:
            sums[index] += value
        for index in range(len(sums) - 1, 0, -1):
            sums[self._elements[index].parent] += sums[index]
        return sums


def _unlinked_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)
