"""Extracts a page's main article from its text blocks, given the subtrees that recur on its host."""

import re
from collections.abc import Iterable, Set

import numpy as np

from reviewtide.llm.arrays import sizes_to_offsets
from reviewtide.llm.markup import Element, Outline, is_hidden

# Boilerplate is identified by its tag, or by a keyword in its class, id or role attribute.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts alertdialog banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies dialog footer header masthead
    menu modal nav navbar navigation newsletter notice pagination popup promo related replies share
    sidebar social sponsor sponsored subscribe widget""".split()
)
# Elements that can contain the paragraphs of an article.
CONTAINER_TAGS = frozenset("article body center div form main section td".split())
# Without semantic markup, the body is the innermost container with this fraction of the content.
BODY_TEXT_RATIO = 0.7
RECURRING_WEIGHT = 0.1
MAX_LINK_DENSITY = 0.5
# Recurring containers that make up more than this fraction of an article are kept as part of it.
MAX_BOX_RATIO = 0.4
# An article with at least this fraction of site-wide text is treated as republished, not template.
REPUBLISHED_RATIO = 0.8

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Page:
    """A parsed HTML page. ``aside`` is a mask of the blocks that its markup flags as boilerplate."""

    def __init__(self, html: str):
        outline = Outline(html)
        self.blocks = outline.blocks
        self.elements = outline.elements
        self._sizes = np.array([len(block.text) for block in self.blocks], np.int64)
        self._chars_before = sizes_to_offsets(self._sizes)
        self._headlines_before = sizes_to_offsets(
            self._within(e for e in self.elements if e.tag == "h1")
        )
        self._containers = [e for e in self.elements if e.tag in CONTAINER_TAGS]
        self._marked = self._marked_article()
        self.aside = self._within(filter(self._is_aside, self.elements))

    def article(
        self, recurring_digests: Set[int], site_wide_digests: Set[int]
    ) -> tuple[list[str], int]:
        """Return the article's text blocks and the number of blocks removed as site template.

        Subtrees are identified by digest. Outside the article body, every recurring subtree is
        removed. Inside it, recurring containers are removed, but paragraphs are removed only if
        they are site-wide, because articles quote each other.
        """
        is_recurring = self._within(
            e for e in self.elements if e.digest in recurring_digests
        )
        is_site_wide = self._within(
            e for e in self.elements if e.digest in site_wide_digests
        )
        is_link_heavy = (
            np.array([block.link_chars for block in self.blocks])
            > MAX_LINK_DENSITY * self._sizes
        )
        weights = (
            self._sizes
            * ~(self.aside | is_link_heavy)
            * np.where(is_recurring, RECURRING_WEIGHT, 1)
        )
        in_scope, in_body = self._scope_and_body(weights)
        body_sizes = self._sizes * (in_body & ~self.aside)
        if body_sizes[is_site_wide].sum() >= REPUBLISHED_RATIO * body_sizes.sum():
            is_site_wide &= ~in_body
        in_recurring_container = self._within(
            e for e in self._containers if e.digest in recurring_digests
        )
        container_chars = body_sizes[in_recurring_container].sum()
        if container_chars and (
            container_chars > MAX_BOX_RATIO * body_sizes.sum()
            or self._paragraphs_are_boxes(body_sizes)
        ):
            in_recurring_container &= ~in_body
        is_template = is_site_wide | in_recurring_container | (is_recurring & ~in_body)
        is_content = (
            in_scope & ~is_template & ~self.aside & ~self._menus(is_link_heavy, in_body)
        )
        return [self.blocks[i].text for i in np.flatnonzero(is_content)], int(
            is_template.sum()
        )

    def _within(self, elements: Iterable[Element]) -> np.ndarray:
        mask = np.zeros(len(self.blocks), bool)
        for element in elements:
            mask[element.first : element.after] = True
        return mask

    def _size(self, element: Element) -> int:
        return self._chars_before[element.after] - self._chars_before[element.first]

    def _has_headline(self, element: Element) -> bool:
        return (
            self._headlines_before[element.after]
            > self._headlines_before[element.first]
        )

    def _paragraphs_are_boxes(self, body_sizes: np.ndarray) -> bool:
        return (
            body_sizes[self._within(e for e in self.elements if e.tag == "p")].sum()
            < body_sizes.sum() / 2
        )

    def _marked_article(self) -> Element | None:
        articles_with_headline = [
            e for e in self.elements if e.tag == "article" and self._has_headline(e)
        ]
        main_elements = [
            e for e in self.elements if "main" in (e.tag, e.attributes.get("role"))
        ]
        return max(
            articles_with_headline or main_elements, key=self._size, default=None
        )

    def _is_aside(self, element: Element) -> bool:
        signals = BOILERPLATE_TAGS.intersection([element.tag])
        if element.attributes and element.tag not in ("html", "body"):
            if is_hidden(element.attributes):
                return True
            attribute_text = " ".join(
                element.attributes.get(name, "") for name in ("class", "id", "role")
            )
            signals |= BOILERPLATE_KEYWORDS.intersection(
                map(str.lower, _NAME_WORD_PATTERN.findall(attribute_text))
            )
        if not signals:
            return False
        # Avoid false positives: an article's wrapper is often named after adjacent boilerplate,
        # and an article can have its own header.
        marked_article = self._marked
        if marked_article:
            return not (
                element.spans(marked_article)
                or signals == {"header"}
                and marked_article.spans(element)
            )
        if signals & BOILERPLATE_TAGS - {"form"} and element.tag in BOILERPLATE_TAGS:
            return True
        text_ratio = self._size(element) / self._chars_before[-1]
        if self._headlines_before[-1]:
            return not (text_ratio > 0.5 and self._has_headline(element))
        return text_ratio < 0.9 or element.after - element.first == 1

    def _scope_and_body(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the candidate article blocks and of the blocks inside the article body."""
        in_scope = (
            self._within([self._marked])
            if self._marked
            else np.ones(len(weights), bool)
        )
        if self._marked and self._marked.tag == "article":
            return in_scope, in_scope
        weights = weights * in_scope
        in_article = in_scope & self._within(
            e for e in self.elements if e.tag == "article"
        )
        if weights[in_article].sum() > weights.sum() / 2:
            return (
                in_article | in_scope & (np.diff(self._headlines_before) > 0),
                in_article,
            )
        body = self._unmarked_body(weights)
        return (
            (in_scope & ~self._beside(body), self._within([body]))
            if body
            else (in_scope, in_scope)
        )

    def _unmarked_body(self, weights: np.ndarray) -> Element | None:
        """Infer the article body when the markup does not identify it.

        Prefer the container that directly holds the most text, if it has a headline. Otherwise
        use the innermost container with more than ``BODY_TEXT_RATIO`` of the weighted text.
        """
        # Elements are in post-order, so inner ones come first.
        nearest_container = np.full(len(weights), len(self._containers))
        for i, container in reversed(list(enumerate(self._containers))):
            nearest_container[container.first : container.after] = i
        best_index = np.bincount(nearest_container, weights, minlength=1).argmax()
        if best_index < len(self._containers) and self._has_headline(
            self._containers[best_index]
        ):
            return self._containers[best_index]
        prefix_sums = sizes_to_offsets(weights.astype(np.int64))
        for container in self._containers:
            if (
                prefix_sums[container.after] - prefix_sums[container.first]
                > BODY_TEXT_RATIO * prefix_sums[-1]
            ):
                return container
        return None

    def _beside(self, body: Element) -> np.ndarray:
        """Flag blocks in containers whose class or id matches no container overlapping the body.

        The article's headline and lead are never flagged.
        """

        def get_class_or_id(element: Element) -> str:
            return element.attributes.get("class") or element.attributes.get("id", "")

        overlapping = (
            e for e in self._containers if e.first < body.after and body.first < e.after
        )
        body_names = {"", *map(get_class_or_id, overlapping)}
        is_unrelated = self._within(
            e for e in self._containers if get_class_or_id(e) not in body_names
        )
        headline_indices = np.flatnonzero(
            (np.diff(self._headlines_before) * ~self.aside)[: body.first]
        )
        if len(headline_indices) and not self._has_headline(body):
            is_unrelated[headline_indices[-1] : body.first] = False
        return is_unrelated

    def _menus(self, is_link_heavy: np.ndarray, in_body: np.ndarray) -> np.ndarray:
        """Flag link-heavy blocks outside the body, and consecutive ones inside an unmarked body."""
        if self._marked and self._marked.tag == "article":
            return is_link_heavy & ~in_body
        has_link_neighbour = np.append(is_link_heavy[1:], False) | np.append(
            False, is_link_heavy[:-1]
        )
        return is_link_heavy & (~in_body | has_link_neighbour[: len(is_link_heavy)])
