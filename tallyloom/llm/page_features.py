"""Block features for the block labeller: tag path, hashed bag of words and position within the page."""

from __future__ import annotations

import functools
import math
import re
import string
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa

from tallyloom.llm.lstm import UNLABELLED
from tallyloom.llm.page_blocks import BLOCK_TAGS, Block, Page
from tallyloom.llm.ragged import lengths_to_offsets, row_indices
from tallyloom.llm.words import (
    WHITESPACE,
    build_translation_table,
    split_words,
    to_newline_terminated,
)

NAME_BUCKETS = 16
WORD_BITS = 7

# Page section roles and the keywords that commonly identify them in tag, class, id and role names.
ROLE_WORDS = {
    "menu": "nav navbar navigation menu menubar breadcrumb crumb pagination pager toolbar topbar toc skip",
    "header": "header hdr masthead banner logo branding tagline",
    "footer": "footer foot ftr address contentinfo copyright colophon legal imprint",
    "sidebar": "aside sidebar side complementary widget rail",
    "teaser": "related recommended popular trending teaser more share sharing social",
    "notice": "notice cookie consent gdpr alert notification popup modal dialog disclaimer paywall",
    "advert": "ad adv advert advertisement advertising adsbygoogle sponsor sponsored promo promotion",
    "form": "form button label select newsletter subscribe signup login search",
    "comment": "comment reply replies respond response discussion disqus thread",
    "byline": "byline author meta dateline",
    "story": "article main content post entry story prose text body",
}

_TAGS = sorted(BLOCK_TAGS | {"a", "span", "small", "time"})
_TAG_BITS = {tag: 1 << index for index, tag in enumerate(_TAGS)}
_ROLE_BITS = {role: 1 << index for index, role in enumerate(ROLE_WORDS, len(_TAGS))}
_WORD_ROLES = {
    form: _ROLE_BITS[role]
    for role in ROLE_WORDS
    for word in ROLE_WORDS[role].split()
    for form in (word, word + "s")
}
_BOILERPLATE_MASK = sum(_ROLE_BITS.values()) - _ROLE_BITS["story"]
_NAMING_ATTRIBUTE = re.compile(
    r"""\s(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-comments" describe an element's context or category rather than its role.
_MODIFIER_CLASS = re.compile(
    r"(?<![a-z])(?:has|with|no|category|tag)[-_][\w-]+", re.IGNORECASE
)
# Role keywords that are unambiguous even as the prefix or suffix of a compound such as "mainmenu".
_STEMS = "menu|nav|footer|sidebar|cookie|advert|comment(?!ary)|widget|banner|sponsor|related|content|article"
_COMPOUND = re.compile(f"^(?:{_STEMS})|(?:{_STEMS})s?$")
_BYTE_TABLE = build_translation_table(
    WHITESPACE + string.punctuation.encode(), lower_case=True
)
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# Feature vector layout: tags and roles, other names (hashed), words (hashed), then numeric features.
_PATH_BITS = len(_TAGS) + len(ROLE_WORDS) + NAME_BUCKETS
_N_NUMERIC_FEATURES = 18
HASHED_FEATURES = slice(_PATH_BITS - NAME_BUCKETS, _PATH_BITS + 2**WORD_BITS)
N_BLOCK_FEATURES = HASHED_FEATURES.stop + _N_NUMERIC_FEATURES

# A block's features can take 100x the memory of its markup, so they are computed in chunks of this many blocks.
BLOCKS_PER_PORTION = 4096


@dataclass(slots=True)
class _Node:
    """Per-element statistics: total and non-link text length, depth in block elements and tag path bitmask."""

    chars: int = 0
    plain: int = 0
    in_children: int = 0
    holds_title: bool = False
    container: int = 0
    depth: int = 0
    path: int = 0
    shared_with_title: int = 0


class Outline:
    """A page annotated with the text lengths and tag paths of its elements."""

    def __init__(self, page: Page):
        self.page = page
        self._nodes = [_Node() for _ in page.elements]
        self._add_up_text()
        self._trace_paths()
        h1_indices = [
            index for index, block in enumerate(page.blocks) if self._tag(block) == "h1"
        ]
        self._title = max(
            h1_indices,
            key=lambda index: self._title_rank(page.blocks[index]),
            default=None,
        )
        self._around_title = self._relate_to_title()

    def paths(self) -> list[int]:
        """Return a bitmask per block of the tags, roles and hashed names of its enclosing elements."""
        return [self._nodes[block.element].path for block in self.page.blocks]

    def measures(self) -> Iterator[tuple[float, ...]]:
        """Yield each block's numeric features, such as length, link density, ancestor text share and title distance."""
        nodes = self._nodes
        blocks = self.page.blocks
        total = max(self._nodes[0].plain, 1)
        has_title = self._title is not None
        title_depth = nodes[blocks[self._title].element].depth if has_title else 0
        previous = nodes[0]
        for index, block in enumerate(blocks):
            box = nodes[self.page.elements[block.element].box]
            parent = nodes[box.container]
            grandparent = nodes[parent.container]
            text_stats = (
                math.log(len(block.text)) / 5,
                block.link_chars / len(block.text),
                block.text[-1] in ".!?。",
            )
            boilerplate_cues = (
                "©" in block.text,
                sum(map(str.isdigit, block.text[-12:])) / 4,
            )
            text_shares = [
                chars / total
                for chars in (
                    box.plain,
                    parent.in_children,
                    parent.plain,
                    grandparent.plain,
                )
            ]
            link_densities = [
                1 - node.plain / node.chars for node in (parent, grandparent)
            ]
            transition = (
                math.tanh(box.depth - previous.depth),
                box.container == previous.container,
            )
            distances = [
                has_title * math.tanh((depth - box.shared_with_title) / 3)
                for depth in (box.depth, title_depth)
            ]
            title_flags = (
                has_title,
                has_title and index >= self._title,
                index == self._title,
            )
            yield (
                *text_stats,
                *boilerplate_cues,
                *text_shares,
                *link_densities,
                *transition,
                *distances,
                *title_flags,
            )
            previous = box

    def evident_labels(self) -> list[int]:
        """Infer weak labels from the markup: 0 for boilerplate, 1 for prose directly in the title's article."""
        labels = []
        for index, block in enumerate(self.page.blocks):
            container = self._nodes[self.page.elements[block.element].box].container
            in_article = (
                self.page.elements[container].tag == "article"
                and container in self._around_title
            )
            is_prose = self._tag(block) in (
                "p",
                *_HEADINGS,
            ) and 2 * block.link_chars < len(block.text)
            if self._nodes[block.element].path & _BOILERPLATE_MASK:
                labels.append(UNLABELLED if index == self._title else 0)
            else:
                labels.append(1 if in_article and is_prose else UNLABELLED)
        return labels

    def _tag(self, block: Block) -> str:
        return self.page.elements[self.page.elements[block.element].box].tag

    def _title_rank(self, block: Block) -> tuple[bool, bool, int]:
        """Rank a title candidate, preferring main content to boilerplate, then longer text (site names are short)."""
        path = self._nodes[block.element].path
        return (
            bool(path & _ROLE_BITS["story"]),
            not path & _BOILERPLATE_MASK,
            len(block.text) - block.link_chars,
        )

    def _add_up_text(self) -> None:
        elements, nodes = self.page.elements, self._nodes
        for block in self.page.blocks:
            box = elements[elements[block.element].box]
            node = nodes[block.element]
            n_chars = len(block.text)
            node.chars += n_chars
            node.plain += n_chars - block.link_chars
            node.holds_title |= box.tag == "h1"
            nodes[elements[box.parent].box].in_children += n_chars - block.link_chars
        for element, node in zip(elements[:0:-1], nodes[:0:-1]):
            parent = nodes[element.parent]
            parent.chars += node.chars
            parent.plain += node.plain
            parent.holds_title |= node.holds_title or element.tag == "main"

    def _trace_paths(self) -> None:
        elements, nodes = self.page.elements, self._nodes
        for index in range(1, len(elements)):
            element, node = elements[index], nodes[index]
            bits = _element_bits(
                element.tag, " ".join(_NAMING_ATTRIBUTE.findall(element.attributes))
            )
            if self._wraps_story(element.tag, node):
                bits &= ~_BOILERPLATE_MASK
            node.container = elements[element.parent].box
            node.depth = nodes[element.parent].depth + (element.box == index)
            node.path = nodes[element.parent].path | bits

    def _wraps_story(self, tag: str, node: _Node) -> bool:
        """Return whether an element clearly wraps the whole article, and so is not boilerplate regardless of name."""
        if tag in ("html", "body", "main") or (tag == "article" and node.holds_title):
            return True
        root = self._nodes[0]
        # Some site builders wrap the whole page, including menus, in a single form.
        is_page_form = (
            tag == "form" and 2 * (node.chars - node.plain) > root.chars - root.plain
        )
        return (node.holds_title and 2 * node.plain > root.plain) or (
            is_page_form and 2 * node.chars > root.chars
        )

    def _relate_to_title(self) -> set[int]:
        """Record the depth of each element's lowest common ancestor with the title; return the title's ancestors."""
        elements = self.page.elements
        nodes = self._nodes
        ancestors = {0}
        index = 0 if self._title is None else self.page.blocks[self._title].element
        while index:
            ancestors.add(index)
            index = elements[index].parent
        for index, (element, node) in enumerate(zip(elements, nodes)):
            node.shared_with_title = (
                node.depth
                if index in ancestors
                else nodes[element.parent].shared_with_title
            )
        return ancestors


def extract_block_features(
    outlines: Sequence[Outline],
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of :data:`N_BLOCK_FEATURES` features per block, and the row offsets of each page."""
    return np.concatenate(list(iter_feature_chunks(outlines))), block_offsets(outlines)


def block_offsets(outlines: Sequence[Outline]) -> np.ndarray:
    """Return each page's offset into the concatenated blocks of all pages."""
    return lengths_to_offsets([len(outline.page.blocks) for outline in outlines])


def iter_feature_chunks(outlines: Sequence[Outline]) -> Iterator[np.ndarray]:
    """Yield the rows of :func:`extract_block_features` in chunks of bounded size. The first chunk is empty."""
    yield np.empty((0, N_BLOCK_FEATURES), np.float32)
    rows = chain.from_iterable(
        zip(outline.page.blocks, outline.paths(), outline.measures())
        for outline in outlines
    )
    path_bytes = math.ceil(_PATH_BITS / 8)
    while chunk := list(islice(rows, BLOCKS_PER_PORTION)):
        blocks, paths, numeric_features = zip(*chunk)
        packed = np.frombuffer(
            b"".join(path.to_bytes(path_bytes, "little") for path in paths), np.uint8
        )
        bits = np.unpackbits(packed.reshape(-1, path_bytes), 1, _PATH_BITS, "little")
        yield np.hstack(
            [bits, _hashed_words([block.text for block in blocks]), numeric_features],
            dtype=np.float32,
        )


@functools.lru_cache(maxsize=4096)
def _element_bits(tag: str, names: str) -> int:
    bits = _TAG_BITS.get(tag, 0) | (0 if tag == "body" else _WORD_ROLES.get(tag, 0))
    for name in map(str.lower, _NAME_WORD.findall(_MODIFIER_CLASS.sub("", names))):
        for word in (
            [name] if name in _WORD_ROLES else _COMPOUND.findall(name) or [name]
        ):
            bits |= _WORD_ROLES.get(word) or 1 << (
                HASHED_FEATURES.start + zlib.crc32(word.encode()) % NAME_BUCKETS
            )
    return bits


def _hashed_words(texts: list[str]) -> np.ndarray:
    """Return the fraction of each text's words that falls into each hash bucket."""
    words = split_words(
        to_newline_terminated(pa.array(texts, pa.large_string())), _BYTE_TABLE
    )
    encoded = words.spelled.to_binary().dictionary_encode()
    hashes = np.fromiter(
        map(zlib.crc32, encoded.dictionary.to_numpy(zero_copy_only=False)), np.int64
    )
    flat_indices = (
        row_indices(words.per_text) << WORD_BITS
        | (hashes >> 32 - WORD_BITS)[encoded.indices.to_numpy()]
    )
    counts = (
        np.bincount(flat_indices, minlength=len(texts) << WORD_BITS)
        .reshape(-1, 2**WORD_BITS)
        .astype(np.float32)
    )
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
