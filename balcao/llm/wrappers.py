"""Main text extraction from web pages using wrapper induction.

Pages on the same host share a template. Their trees are aligned by simple tree matching (Yang, 1991) and merged into
a wrapper, in which repeated siblings share a slot. Text that is constant in its slot across pages is template text.
Variable slots are content unless they hold dynamic boilerplate, such as rotating ads, menus and reader comments,
which is detected by its markup, its high link density, or its position outside the main content region.

Large hosts are aligned in slices, and the per-slice wrappers are then merged. All statistics are aggregated over the
whole host, by slot of the merged wrapper.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import batched, count, groupby, pairwise
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lower, regexp_extract, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from balcao.functions.expressions import named
from balcao.llm.arrays import iter_chunk_slices
from balcao.llm.page_tree import (
    PROSE_TAGS,
    TEXT_KIND,
    ElementKind,
    Node,
    finalize_node,
    parse,
)
from balcao.llm.runtime import ship_library, materialize_for_join, stored
from balcao.operators.joins import lookup

# Larger hosts are hash-partitioned into slices of about this many pages, which are aligned in parallel.
PAGES_PER_GROUP = 64
# Articles can quote each other, so a paragraph is template text only if it appears on at least this many pages
# and on nearly all pages that use its slot.
MIN_PAGES_FOR_PROSE = 5
PROSE_SHARE = 0.9
# A page is a duplicate if earlier pages contain more than this fraction of its article (or its text, if it has none).
COPIED_ARTICLE_SHARE = 0.5
COPIED_PAGE_SHARE = 0.95
# Minimum fraction of the variable text a slot must contain for everything outside it to count as boilerplate.
MAIN_REGION_SHARE = 0.8
# Matching is recursive, so blocks nested deeper than this are flattened into siblings, preserving text and priority.
MAX_DEPTH = 200

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_PAGE_KEY = ("site", "page")
_MAX_GROUP_CHARACTERS = 1 << 24
_BATCH_ROWS = 10_000
# Cache limits for alignment table cells and subtree scores. Uncached values are recomputed.
_HELD_CELLS = 1 << 22
_HELD_SCORES = 1 << 18


def extract_main_text(
    pages: DataFrame, group_pages: int = PAGES_PER_GROUP
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each full ``html`` document.

    Content blocks are joined with spaces in document order. Every input row produces a result, with empty text if the
    page is null or has no content. Duplicate pages do not count towards template detection. A page that is the only
    one on its host, or has a null ``url``, is classified by its markup alone. Other columns are ignored, and empty
    input produces empty output.
    """
    ship_library(pages.sparkSession)
    with_host = pages.select(
        "page_id",
        "url",
        "html",
        regexp_extract(lower("url"), _HOST_PATTERN, 1).alias("host"),
    )
    slice_counts = (
        with_host.where("host != ''")
        .groupBy("host")
        .agg(*named(parts=f"ceil(count(*) / {group_pages})"))
    )
    keyed = with_host.withColumn("page", xxhash64("page_id", "url", "html"))
    keyed = keyed.withColumn("site", expr("if(host != '', xxhash64(host), page)"))
    grouped = (
        lookup(
            keyed,
            materialize_for_join(
                slice_counts.where("parts > 1"), "48 + octet_length(host)"
            ),
            "host",
        )
        .selectExpr(
            "site", "page", "html", "xxhash64(site, pmod(page, parts)) AS group"
        )
        .repartition("group")
        .sortWithinPartitions("group", "page")
    )
    exclusions = materialize_for_join(
        _find_non_content_blocks(*_assign_host_slots(grouped, 2 * group_pages)),
        "64 + 4 * size(unwanted)",
    )

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["html"], _MAX_GROUP_CHARACTERS):
                rows = batch[chunk_slice]
                texts = list(
                    map(
                        _extract_text_excluding,
                        rows["html"].fill_null("").to_pylist(),
                        rows["unwanted"].to_pylist(),
                    )
                )
                yield rows.select(["page_id", "url"]).append_column(
                    "text", pa.array(texts, pa.string())
                )

    # Parse the pages a second time to avoid storing their text while the statistics are computed.
    with_exclusions = lookup(keyed, exclusions, _PAGE_KEY).select(
        "page_id", "url", "html", "unwanted"
    )
    return with_exclusions.mapInArrow(
        extract_partition,
        f"{pages.select('page_id', 'url').schema.toDDL()}, text string",
    )


def extract_host_texts(pages: list[str]) -> list[str]:
    """Induce a wrapper from the pages of a single host and return the main text of each page."""
    wrapper = Wrapper()
    aligned = [wrapper.learn(parse(html)) for html in pages]
    return [
        " ".join(block.text for block in blocks) for blocks in wrapper.contents(aligned)
    ]


class Slot:
    """A wrapper node with text statistics aggregated over distinct pages."""

    __slots__ = (
        "kind",
        "parent",
        "children",
        "texts",
        "pages",
        "blocks",
        "characters",
        "linked",
    )

    def __init__(self, kind: ElementKind, parent: "Slot | None") -> None:
        self.kind, self.parent = kind, parent
        self.children: list[Slot] = []
        self.texts: Counter[str] = Counter()
        self.pages = self.blocks = self.characters = self.linked = 0

    def lineage(self) -> Iterator["Slot"]:
        """Yield this slot followed by its ancestors."""
        slot = self
        while slot:
            yield slot
            slot = slot.parent


class TextBlock(NamedTuple):
    """A run of text outside boilerplate markup.

    ``marked`` is its priority: 2 inside an article, 1 elsewhere in the main section, and 0 otherwise.
    """

    slot: Slot
    text: str
    linked: int
    marked: int


class Wrapper:
    """The merged page tree for a single host."""

    def __init__(self) -> None:
        self._root = Slot(ElementKind("#page"), None)
        self._seen: set[str] = set()

    def align(self, page: Node) -> list[TextBlock]:
        """Align a page with the wrapper, add any missing slots, and return the page's blocks."""
        blocks: list[TextBlock] = []
        matcher = TreeMatcher()

        def visit(slot: Slot, node: Node, priority: int, depth: int) -> None:
            kind = node.kind
            if kind is TEXT_KIND:
                blocks.append(TextBlock(slot, node.text, node.linked, priority))
            elif not _is_boilerplate(node, page, priority):
                priority = max(priority, 2 * kind.article, kind.main)
                if depth == MAX_DEPTH:
                    node = _flatten_node(node, page, priority)
                for child_slot, children in matcher.merge(slot, node):
                    for child in children:
                        visit(child_slot, child, priority, depth + 1)

        visit(self._root, page, 0, 0)
        return blocks

    def outline(self) -> tuple[dict[Slot, int], str]:
        """Return each slot's breadth-first index, and a JSON outline of each non-root slot's parent and kind."""
        slots = [self._root]
        for slot in slots:
            slots += slot.children
        slot_indices = {slot: index for index, slot in enumerate(slots)}
        return slot_indices, json.dumps(
            [(slot_indices[slot.parent], *slot.kind) for slot in slots[1:]]
        )

    def absorb(self, outline: str) -> list[Slot]:
        """Merge another wrapper's outline as if it were a page, and return the merged slot for each outline index."""
        nodes = [Node(self._root.kind)]
        for parent_index, *kind in json.loads(outline):
            nodes.append(Node(ElementKind(*kind)))
            nodes[parent_index].children.append(nodes[-1])
        for node in reversed(nodes):
            for position, child in enumerate(node.children):
                # Keep adjacent slots distinct even if they have the same structure.
                child.shape = hash(
                    (
                        child.kind,
                        position % 2,
                        *(grandchild.shape for grandchild in child.children),
                    )
                )
        matcher, pairs = TreeMatcher(), [(self._root, nodes[0])]
        for slot, node in pairs:
            pairs += [
                (child_slot, child)
                for child_slot, (child,) in matcher.merge(slot, node)
            ]
        return [slot for slot, _ in pairs]

    def learn(self, page: Node) -> list[TextBlock]:
        """Align a page and return its blocks, updating slot statistics unless the page is a duplicate."""
        blocks = self.align(page)
        if not self._is_copy(blocks):
            for slot in {block.slot for block in blocks}:
                slot.pages += 1
            for slot, text, link_chars, _ in set(blocks):
                slot.texts[text] += 1
                slot.blocks += 1
                slot.characters += len(text)
                slot.linked += link_chars
        self._seen.update(block.text for block in blocks)
        return blocks

    def contents(self, pages: list[list[TextBlock]]) -> Iterator[list[TextBlock]]:
        """Yield the content blocks of each page, given the blocks returned by ``learn``."""
        candidates = [
            [
                block
                for block in _select_priority_blocks(blocks)
                if not _is_template(block)
            ]
            for blocks in pages
        ]
        chars_by_slot: Counter[Slot] = Counter()
        for block in (
            block for blocks in candidates for block in blocks if block.marked < 2
        ):
            chars_by_slot[block.slot] += len(block.text)
        region = _find_main_region(self._root, chars_by_slot)
        for blocks in candidates:
            main_blocks = [
                block
                for block in blocks
                if block.marked == 2 or region in block.slot.lineage()
            ]
            yield main_blocks or blocks

    def _is_copy(self, blocks: list[TextBlock]) -> bool:
        """Return whether most of the article was already seen, or nearly all of the page if it has no article."""
        priority_blocks = _select_priority_blocks(blocks)
        seen_chars = sum(
            len(block.text) for block in priority_blocks if block.text in self._seen
        )
        threshold = (
            COPIED_ARTICLE_SHARE
            if priority_blocks and priority_blocks[0].marked == 2
            else COPIED_PAGE_SHARE
        )
        return seen_chars > threshold * sum(
            len(block.text) for block in priority_blocks
        )


class TreeMatcher:
    """Simple tree matching of a page against a wrapper: the maximum mapping preserving parents and sibling order."""

    def __init__(self) -> None:
        self._scores: dict[tuple[Slot, int], int] = {}
        self._merged: dict[tuple[Slot, int], list[Slot]] = {}

    def score(self, slot: Slot, node: Node) -> int:
        """Return the number of node pairs in the maximum matching of the two subtrees."""
        if slot.kind != node.kind:
            return 0
        if (slot, node.shape) not in self._scores:
            total = (
                _Alignment(
                    slot.children, _group_repeated_children(node), self.score
                ).total()
                if node.children
                else 0
            )
            if len(self._scores) >= _HELD_SCORES:
                self._scores.clear()
            self._scores[slot, node.shape] = 1 + total
        return self._scores[slot, node.shape]

    def merge(self, slot: Slot, node: Node) -> Iterator[tuple[Slot, list[Node]]]:
        """Pair each run of same-shaped children of ``node`` with a slot, inserting new slots for unmatched runs."""
        runs = _group_repeated_children(node)
        if (slot, node.shape) not in self._merged:
            existing_slots = slot.children
            matches = (
                _Alignment(existing_slots, runs, self.score).matches()
                if existing_slots
                else {}
            )
            slot.children, assigned_slots, cursor = [], [], 0
            for run_index, run in enumerate(runs):
                if run_index in matches:
                    slot.children += existing_slots[cursor : matches[run_index] + 1]
                    cursor = matches[run_index] + 1
                else:
                    slot.children.append(Slot(run[0].kind, slot))
                assigned_slots.append(slot.children[-1])
            slot.children += existing_slots[cursor:]
            self._merged[slot, node.shape] = assigned_slots
        return zip(self._merged[slot, node.shape], runs)


class _Alignment:
    """Optimal order-preserving alignment of slots with runs of nodes, using memory-efficient dynamic programming (DP).

    Cell ``(i, j)`` of the DP table is the best total score for the slots from ``i`` on and the runs from ``j`` on.
    """

    def __init__(
        self,
        slots: list[Slot],
        runs: list[list[Node]],
        score: Callable[[Slot, Node], int],
    ) -> None:
        self._nodes = [run[0] for run in runs]
        self._score = score
        self._alike: dict[ElementKind, dict[int, list[int]]] = defaultdict(dict)
        for run_index, node in enumerate(self._nodes):
            self._alike[node.kind].setdefault(node.shape, []).append(run_index)
        self._places = [
            position for position, slot in enumerate(slots) if slot.kind in self._alike
        ]
        self._slots = [slots[position] for position in self._places]

        # Leading pairs that are mutual best matches belong to an optimal alignment, so they can skip the DP table.
        best_scores: dict[Slot | int, int] = defaultdict(int)
        for slot in self._slots:
            for shape, run_indices in self._alike[slot.kind].items():
                gain = score(slot, self._nodes[run_indices[0]])
                best_scores[slot], best_scores[shape] = max(
                    best_scores[slot], gain
                ), max(best_scores[shape], gain)
        self._settled = self._settled_total = 0
        for slot, node in zip(self._slots, self._nodes):
            if not score(slot, node) == best_scores[slot] == best_scores[node.shape]:
                break
            self._settled, self._settled_total = (
                self._settled + 1,
                self._settled_total + best_scores[slot],
            )
        self._open = self._slots[self._settled :] if self._settled < len(runs) else []
        if self._open:
            self._models = np.array(
                [
                    self._alike[node.kind][node.shape][0]
                    for node in self._nodes[self._settled :]
                ]
            )

    def total(self) -> int:
        """Return the total score of the matched pairs."""
        if not self._open:
            return self._settled_total
        row = np.zeros(len(self._models) + 1, np.int32)
        for slot in reversed(self._open):
            row = _compute_row_above(row, self._gains(slot))
        return self._settled_total + int(row[0])

    def matches(self) -> dict[int, int]:
        """Map each matched run's index to its slot's position. Ties resolve to the first pair."""
        matches = dict(enumerate(self._places[: self._settled]))
        j = 0
        positions = self._places[self._settled :]
        for slot, position, (row, row_below) in zip(
            self._open, positions, pairwise(self._rows())
        ):
            gains = self._gains(slot)
            while row[j]:
                if gains[j] and row[j] == row_below[j + 1] + gains[j]:
                    matches[self._settled + j] = position
                    j += 1
                    break
                if row[j] == row_below[j]:
                    break
                j += 1
        return matches

    def _rows(self) -> Iterator[np.ndarray]:
        """Yield DP rows top-down. Rows are computed bottom-up, so midpoint rows are kept as checkpoints."""
        checkpoints = [(len(self._open), np.zeros(len(self._models) + 1, np.int32))]
        for target in range(len(self._open) + 1):
            while checkpoints[-1][0] > target:
                stop, row = checkpoints[-1]
                start = (
                    stop - 1
                    if (stop - target) * len(row) <= _HELD_CELLS
                    else (target + stop) // 2
                )
                for slot in reversed(self._open[start:stop]):
                    row = _compute_row_above(row, self._gains(slot))
                checkpoints.append((start, row))
            yield checkpoints.pop()[1]

    def _gains(self, slot: Slot) -> np.ndarray:
        gains = np.zeros(len(self._nodes), np.int32)
        for run_indices in self._alike[slot.kind].values():
            gains[run_indices[0]] = self._score(slot, self._nodes[run_indices[0]])
        return gains[self._models]


def _compute_row_above(row_below: np.ndarray, gains: np.ndarray) -> np.ndarray:
    row = row_below.copy()
    np.maximum(row_below[:-1], row_below[1:] + gains, out=row[:-1])
    return np.maximum.accumulate(row[::-1])[::-1]


def _group_repeated_children(node: Node) -> list[list[Node]]:
    return [list(run) for _, run in groupby(node.children, attrgetter("shape"))]


def _select_priority_blocks(blocks: list[TextBlock]) -> list[TextBlock]:
    """Return a page's article blocks, falling back to its main section and then to all blocks."""
    max_priority = max((block.marked for block in blocks), default=0)
    return [block for block in blocks if block.marked == max_priority]


def _is_boilerplate(node: Node, page: Node, priority: int) -> bool:
    """Return whether a node's markup identifies it as boilerplate.

    Containers that wrap the headline and most of the page are exempt, as are headers in an article or main section.
    """
    kind = node.kind
    covers_page = node.headed and 2 * node.size > page.size
    is_page_container = covers_page and kind.tag in (
        "div",
        "section",
        "form",
        "main",
        "article",
    )
    return (kind.furniture or kind.header and not priority) and not is_page_container


def _flatten_node(node: Node, page: Node, base_priority: int) -> Node:
    """Flatten ``node`` to one child per non-boilerplate text run, preserving the priority set by its ancestors."""
    flattened = Node(node.kind)
    stack = [(child, node.kind, base_priority) for child in reversed(node.children)]
    while stack:
        current, parent_kind, priority = stack.pop()
        if current.kind is TEXT_KIND:
            container = Node(
                ElementKind(
                    parent_kind.tag,
                    parent_kind.name,
                    article=priority == 2,
                    main=priority == 1,
                )
            )
            container.children.append(current)
            flattened.children.append(finalize_node(container))
        elif not _is_boilerplate(current, page, priority):
            priority = max(priority, 2 * current.kind.article, current.kind.main)
            stack += [
                (child, current.kind, priority) for child in reversed(current.children)
            ]
    return finalize_node(flattened)


def _find_main_region(root: Slot, chars_by_slot: Mapping[Slot, int]) -> Slot:
    """Find the innermost container with most of the variable text, all of the headlines, and no sibling prose."""
    char_counts = Counter()
    headline_counts = Counter()
    for leaf, size in chars_by_slot.items():
        for slot in leaf.lineage():
            char_counts[slot] += size
            headline_counts[slot] += leaf.parent.kind.tag == "h1"
    region = root
    while chars_by_slot:
        largest_child = max(region.children, key=char_counts.__getitem__)
        has_most_text = (
            char_counts[largest_child] >= MAIN_REGION_SHARE * char_counts[root]
        )
        has_prose = any(
            char_counts[slot]
            for slot in region.children
            if slot.kind.tag in PROSE_TAGS | {TEXT_KIND.tag}
        )
        if (
            has_prose
            or not has_most_text
            or headline_counts[largest_child] < headline_counts[region]
        ):
            break
        region = largest_child
    while region.parent and region.kind.tag not in ("div", "section", "main", "td"):
        region = region.parent
    return (
        region
        if any(child.kind != TEXT_KIND for child in region.children)
        else region.parent or region
    )


def _is_plain_prose(slot: Slot) -> bool:
    return slot.parent.kind.tag in PROSE_TAGS and not slot.parent.kind.name


def _is_template(block: TextBlock) -> bool:
    slot = block.slot
    doc_frequency = slot.texts[block.text]
    tag = slot.parent.kind.tag
    if _is_plain_prose(slot) and (block.marked == 2 or slot.blocks > slot.pages):
        is_constant = doc_frequency >= max(
            MIN_PAGES_FOR_PROSE, PROSE_SHARE * slot.pages
        )
    else:
        is_constant = doc_frequency >= 2 and 2 * doc_frequency > slot.pages
    is_link_list = (
        block.marked < 2 and tag != "h1" and 2 * slot.linked > slot.characters
    )
    return is_constant or is_link_list


def _assign_host_slots(
    grouped: DataFrame, max_pages: int
) -> tuple[DataFrame, DataFrame]:
    """Return each page's blocks with their ``slot`` in the host-level wrapper, along with the slot tree."""
    slice_blocks = _store_mapped_rows(
        grouped,
        lambda batches: _extract_slice_blocks(_iter_bounded_groups(batches, max_pages)),
        "site bigint, layout bigint, outline string, page bigint, number int, text bigint, size int, linked int, "
        "marked int, place int, prose boolean, headline boolean, new_text boolean, new_slot boolean",
    )
    outlines = (
        slice_blocks.where("outline IS NOT NULL")
        .select("site", "layout", "outline")
        .distinct()
    )
    slots = _store_mapped_rows(
        outlines.repartition("site").sortWithinPartitions("site", "layout"),
        _merge_slice_slots,
        "site bigint, layout bigint, number int, slot int, parent int, tag string",
    )
    join_key = ("site", "layout", "number")
    blocks = lookup(
        slice_blocks.drop("outline"), slots.select(*join_key, "slot"), join_key
    ).drop("layout", "number")
    return stored(blocks), slots.select("site", "slot", "parent", "tag").distinct()


def _find_non_content_blocks(blocks: DataFrame, slot_tree: DataFrame) -> DataFrame:
    """Return each page's non-content block positions, applying the ``Wrapper.contents`` rules to host-level counts."""
    text_key = ("site", "text")
    slot_text_key = ("site", "slot", "text")
    slot_key = ("site", "slot")
    shared_texts = (
        blocks.groupBy(*text_key)
        .agg(*named(earliest="min(page)", latest="max(page)"))
        .where("earliest < latest")
    )
    priority_blocks = blocks.where("place IS NOT NULL")
    threshold_expr = (
        f"if(max(marked) = 2, {COPIED_ARTICLE_SHARE}D, {COPIED_PAGE_SHARE}D)"
    )
    duplicate_aggs = named(
        copied=f"sum(if(earliest < page, size, 0)) > {threshold_expr} * sum(size)"
    )
    duplicates = (
        lookup(priority_blocks, shared_texts, text_key)
        .groupBy(*_PAGE_KEY)
        .agg(*duplicate_aggs)
        .where("copied")
    )

    text_aggs = named(
        pages="count_if(new_slot)", characters="sum(size)", in_links="sum(linked)"
    )
    deduplicated = lookup(blocks.where("new_text"), duplicates, _PAGE_KEY, "left_anti")
    text_stats = stored(
        deduplicated.groupBy(*slot_text_key).agg(*named(holders="count(*)"), *text_aggs)
    )
    slot_stats = text_stats.groupBy(*slot_key).agg(
        *named(
            pages="sum(pages)",
            repeats="sum(holders) > sum(pages)",
            links="2 * sum(in_links) > sum(characters)",
        )
    )
    with_stats = lookup(
        lookup(
            priority_blocks,
            text_stats.where("holders > 1").select(*slot_text_key, "holders"),
            slot_text_key,
        ),
        slot_stats,
        slot_key,
    )
    is_constant = f"""if(prose AND (marked = 2 OR repeats),
        holders >= greatest({MIN_PAGES_FOR_PROSE}, {PROSE_SHARE}D * pages), 2 * holders > pages)"""
    template_expr = f"coalesce({is_constant} OR marked < 2 AND NOT headline AND links, false) AS template"
    classified = stored(
        with_stats.selectExpr(
            *_PAGE_KEY, "slot", "place", "size", "marked", template_expr
        )
    )

    variable_sizes = (
        classified.where("NOT template AND marked < 2")
        .groupBy(*slot_key)
        .agg(*named(size="sum(size)"))
    )
    sized_tree = (
        lookup(slot_tree, variable_sizes, slot_key)
        .repartition("site")
        .sortWithinPartitions(*slot_key)
    )
    outside_slots = _store_mapped_rows(
        sized_tree,
        _find_slots_outside_main_region,
        "site bigint, slot int, outside boolean",
    )
    position_aggs = named(
        templates="collect_list(if(template, place, NULL))",
        outsiders="collect_list(if(NOT template AND outside, place, NULL))",
        has_inside="bool_or(NOT template AND outside IS NULL)",
    )
    return (
        lookup(classified, outside_slots, slot_key)
        .groupBy(*_PAGE_KEY)
        .agg(*position_aggs)
        .selectExpr(
            *_PAGE_KEY,
            "if(has_inside, concat(templates, outsiders), templates) AS unwanted",
        )
        .where("size(unwanted) > 0")
    )


def _extract_slice_blocks(slices: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield one row per block, with its slot index in the slice's wrapper. Each slice's first row holds the outline.

    Only a page's highest-priority blocks can be content, so only they get a position. Duplicate input rows are skipped.
    """
    previous_key = None
    for batch in slices:
        wrapper, blocks_by_page = Wrapper(), {}
        for site, page, html in zip(
            *(batch[name].to_pylist() for name in (*_PAGE_KEY, "html"))
        ):
            if (site, page) != previous_key:
                blocks_by_page[site, page] = wrapper.align(parse(html or ""))
            previous_key = site, page
        slot_indices, outline = wrapper.outline()
        layout_hash = _hash_text(outline)
        for (site, page), blocks in blocks_by_page.items():
            max_priority = max((block.marked for block in blocks), default=0)
            positions = count()
            seen: set[TextBlock | Slot] = set()
            for block in blocks:
                slot, text, link_chars, priority = block
                position = next(positions) if priority == max_priority else None
                fields = (
                    slot_indices[slot],
                    _hash_text(text),
                    len(text),
                    link_chars,
                    int(priority),
                    position,
                )
                flags = (
                    _is_plain_prose(slot),
                    slot.parent.kind.tag == "h1",
                    block not in seen,
                    slot not in seen,
                )
                yield site, layout_hash, outline, page, *fields, *flags
                seen.update((block, slot))
                outline = None


def _merge_slice_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Map each outline's slots to slot IDs in the host-level wrapper. Parents have lower IDs than their children."""
    for site, rows in _group_by_site(batches):
        wrapper, slot_ids = Wrapper(), {}
        for row in rows:
            for index, slot in enumerate(wrapper.absorb(row["outline"])):
                slot_ids.setdefault(slot, len(slot_ids))
                yield site, row["layout"], index, slot_ids[slot], slot_ids.get(
                    slot.parent
                ), slot.kind.tag


def _find_slots_outside_main_region(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple]:
    """Yield the slots with variable text that are outside their host's main region."""
    for site, rows in _group_by_site(batches):
        slots, chars_by_slot = {}, {}
        for row in rows:
            slot = slots[row["slot"]] = Slot(
                ElementKind(row["tag"]), slots.get(row["parent"])
            )
            if slot.parent:
                slot.parent.children.append(slot)
            if row["size"]:
                chars_by_slot[slot] = row["size"]
        region = _find_main_region(slots[0], chars_by_slot)
        for slot_id, slot in slots.items():
            if slot in chars_by_slot and region not in slot.lineage():
                yield site, slot_id, True


def _extract_text_excluding(html: str, unwanted: list[int] | None) -> str:
    blocks = _select_priority_blocks(Wrapper().align(parse(html)))
    excluded_positions = set(unwanted or ())
    return " ".join(
        block.text
        for position, block in enumerate(blocks)
        if position not in excluded_positions
    )


def _hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - (1 << 63)


def _group_by_site(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[dict]]]:
    return groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("site")
    )


def _store_mapped_rows(
    df: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    ddl: str,
) -> DataFrame:
    """Apply ``map_fn`` to each partition's batches and materialize the resulting rows."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(map_fn(batches), _BATCH_ROWS):
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    return stored(df.mapInArrow(map_partition, ddl))


def _iter_bounded_groups(
    batches: Iterator[pa.RecordBatch], max_pages: int
) -> Iterator[pa.RecordBatch]:
    """Batch consecutive rows by ``group``, splitting groups that duplicates or huge pages make too large to buffer."""
    buffer, current_group, buffer_size = [], None, 0
    for batch in batches:
        for index, (group, html) in enumerate(
            zip(batch["group"].to_pylist(), batch["html"])
        ):
            if buffer and (
                group != current_group
                or len(buffer) >= max_pages
                or buffer_size >= _MAX_GROUP_CHARACTERS
            ):
                yield pa.concat_batches(buffer)
                buffer, buffer_size = [], 0
            buffer.append(batch[index : index + 1])
            current_group = group
            buffer_size = buffer_size + (html.as_buffer().size if html.is_valid else 0)
    if buffer:
        yield pa.concat_batches(buffer)
