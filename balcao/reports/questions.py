"""Answer business questions written in Portuguese by querying the marts.

Each question is parsed against a vocabulary of measures, dimensions and filters, then translated into one aggregate
query on the smallest mart that can answer it. The SQL is returned with the answer for auditing. Questions with words
outside the vocabulary are rejected, because ignoring those words would change the meaning.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from balcao.functions import money
from balcao.functions.calendar import WEEKDAYS
from balcao.functions.expressions import (
    named,
    explode_rows,
    quoted,
    quoted_list,
    union_all,
)
from balcao.policy import EXPORT_DATE
from balcao.reports import vocabulary as words
from balcao.reports.periods import parse_period_conditions
from balcao.reports.wording import QuestionError, QuestionText
from balcao.storage.spec import TableSpec
from balcao.tables import specs

DEFAULT_TOP = 10

ReadMart = Callable[[TableSpec], DataFrame]
# Takes (column, text) and returns the column's values found in the text, as spelled in the product catalog.
FindNames = Callable[[str, str], list[str]]


@dataclass(frozen=True)
class Ranking:
    """A top-N specification: the first ``count`` rows sorted by ``direction``, optionally partitioned by ``per``."""

    direction: str
    count: int
    per: list[str]


@dataclass(frozen=True)
class ParsedQuestion:
    """The structured form of a question. ``conditions`` holds (column, SQL predicate) pairs.

    With ``as_share``, each measure is a percentage of its total: the share from rows matching the non-date condition
    or, if there is no such condition, the share from each group.
    """

    measures: list[str]
    dimensions: list[str]
    conditions: list[tuple[str, str]]
    ranking: Ranking | None
    as_share: bool = False

    @property
    def mart(self) -> TableSpec:
        """The smallest mart that has all the required measures and columns."""
        columns = {
            words.DERIVED_DIMENSION_SOURCES.get(name, name) for name in self.dimensions
        } | dict(self.conditions).keys()
        for mart, measures in words.MEASURES_BY_MART.items():
            if columns <= set(mart.columns) and set(self.measures) <= measures.keys():
                return mart
        raise QuestionError(
            f"no mart has {', '.join([*self.measures, *sorted(columns)])} together"
        )

    @property
    def headings(self) -> list[str]:
        """The output column names of the measures."""
        return [f"{name}_percent" if self.as_share else name for name in self.measures]

    def sql(self, table: str | None = None) -> str:
        """Build the SQL query that answers the question."""
        select_exprs = [
            (
                f"{words.DERIVED_DIMENSIONS[name]} AS {name}"
                if name in words.DERIVED_DIMENSIONS
                else name
            )
            for name in self.dimensions
        ]
        share_filters = [
            sql
            for column, sql in self.conditions
            if self.as_share and column != "sale_date"
        ]
        predicate = " AND ".join(
            sql for _, sql in self.conditions if sql not in share_filters
        )
        source = f"FROM {table or self.mart.name}" + (
            f" WHERE {predicate}" if predicate else ""
        )
        for name, alias in zip(self.measures, self.headings, strict=True):
            agg_expr = words.MEASURES_BY_MART[self.mart][name]
            if share_filters:
                agg_expr = f"try_divide(100D * coalesce({agg_expr} FILTER (WHERE {share_filters[0]}), 0), {agg_expr})"
            elif self.as_share:
                agg_expr = (
                    f"try_divide(100D * {agg_expr}, (SELECT {agg_expr} {source}))"
                )
            elif agg_expr.startswith("sum") and not self.dimensions:
                agg_expr = f"coalesce({agg_expr}, 0)"
            select_exprs.append(f"{agg_expr} AS {alias}")
        clauses = [f"SELECT {', '.join(select_exprs)} {source}"]
        if self.dimensions:
            clauses.append("GROUP BY ALL")
        query, ranking = " ".join(clauses), self.ranking
        if not ranking:
            return query
        order_by = f"ORDER BY {self.headings[0]} {ranking.direction} NULLS LAST, {', '.join(self.dimensions)}"
        if not ranking.per:
            return f"{query} {order_by} LIMIT {ranking.count}"
        ranked_query = f"SELECT *, row_number() OVER (PARTITION BY {', '.join(ranking.per)} {order_by}) AS place FROM ({query})"
        return f"SELECT * EXCEPT (place) FROM ({ranked_query}) WHERE place <= {ranking.count}"


def parse_question(
    question: str, today: date = EXPORT_DATE, find_names: FindNames | None = None
) -> ParsedQuestion:
    """Parse a question or raise ``QuestionError``. Look up catalog names only if the static vocabulary fails."""
    try:
        return _parse_text(
            QuestionText(question), today, {"category": words.CATEGORIES}
        )
    except QuestionError:
        if not find_names:
            raise
    text = QuestionText(question)
    names = {column: find_names(column, text.rest) for column in words.NAMED_FILTERS}
    return _parse_text(
        text, today, {**names, "category": [*words.CATEGORIES, *names["category"]]}
    )


def _parse_text(
    text: QuestionText, today: date, names: dict[str, Iterable[str]]
) -> ParsedQuestion:
    filter_values: dict[str, list[str]] = defaultdict(list)
    for column, value in _parse_named_values(text, names):
        filter_values[column].append(value)
    conditions = [("sale_date", sql) for sql in parse_period_conditions(text, today)]
    conditions += [condition for _, condition in text.take_terms(words.CONDITION_WORDS)]
    for column, value in _parse_categorical_values(text):
        filter_values[column].append(value)
    conditions += [
        (column, f"{column} IN ({quoted_list(values)})")
        for column, values in filter_values.items()
    ]

    directions = [
        direction
        for pattern, direction in words.SUPERLATIVES.items()
        if text.has(pattern)
    ]
    as_share = bool(list(text.take(words.SHARE_PATTERN)))
    measures = list(
        dict.fromkeys(name for _, name in text.take_terms(words.MEASURE_WORDS))
    )
    dimension_terms = text.take_terms(words.DIMENSION_WORDS)
    ranking = _parse_ranking(text, directions, dimension_terms) if directions else None
    mentions_sales = words.NON_SALES_MEASURES.isdisjoint(measures) and list(
        text.take(words.SALES_PATTERN)
    )

    if unknown_tokens := [
        token
        for token in re.findall(r"\w+|[%<>=]", text.rest)
        if token not in words.STOP_WORDS
    ]:
        raise QuestionError(
            f"not understood in {text.original!r}: {', '.join(unknown_tokens)}"
        )
    if not (measures or dimension_terms or mentions_sales):
        raise QuestionError(f"{text.original!r} does not say what to measure")
    if {"state", "region"} <= filter_values.keys():
        raise QuestionError(
            f"{text.original!r} mixes states and regions; ask for one or the other"
        )
    non_date_count = sum(column != "sale_date" for column, _ in conditions)
    if as_share and not (
        measures
        and words.ADDITIVE_MEASURES.issuperset(measures)
        and (non_date_count == 1 or dimension_terms and not non_date_count)
    ):
        raise QuestionError(
            f"{text.original!r} does not say clearly what is a share of what"
        )
    dimensions = list(
        dict.fromkeys(name for _, columns in dimension_terms for name in columns)
    )
    return ParsedQuestion(
        measures or ["revenue"], dimensions, conditions, ranking, as_share
    )


def _parse_ranking(
    text: QuestionText,
    directions: list[str],
    dimension_terms: list[tuple[re.Match, list[str]]],
) -> Ranking:
    """Parse a superlative into a top-N ranking, partitioned by the dimensions that follow "por" or "cada"."""
    partition_terms = [
        term
        for term in dimension_terms
        if re.search(r"\b(?:por|cada) +$", text.rest[: term[0].start()])
    ]
    ranked_terms = [term for term in dimension_terms if term not in partition_terms]
    limits = [
        words.number(match[0])
        for match in text.take(f"(?<!de )(?<!que )(?:{words.NUMBER_PATTERN})")
    ]
    if not ranked_terms or len(directions) > 1 or len(limits) > 1:
        raise QuestionError(
            f"{text.original!r} does not say clearly what to measure and rank"
        )
    default_limit = DEFAULT_TOP if words.is_plural(ranked_terms[0][0].group()) else 1
    return Ranking(
        directions[0],
        limits[0] if limits else default_limit,
        [name for _, names in partition_terms for name in names],
    )


def _parse_named_values(
    text: QuestionText, names: dict[str, Iterable[str]]
) -> Iterator[tuple[str, str]]:
    """Yield category and brand filters. Quoted names are used verbatim; others match ignoring case and accents."""
    for column, keyword in words.NAMED_FILTERS.items():
        yield from (
            (column, match[1])
            for match in text.take(rf'(?i:{keyword}) "([\w &-]+)"', as_written=True)
        )
        for name in sorted(names.get(column, ()), key=len, reverse=True):
            # A name that is also a stop word matches only after its keyword.
            quantifier = "" if words.plain(name) in words.STOP_WORDS else "?"
            if list(
                text.take(
                    f"(?:{keyword} (?:de )?){quantifier}{re.escape(words.plain(name))}"
                )
            ):
                yield column, name


def _parse_categorical_values(text: QuestionText) -> Iterator[tuple[str, str]]:
    yield from (value for _, value in text.take_terms(words.FILTER_WORDS))
    code_pattern = f"(?:{words.STATE_CODE_PATTERN.lower()})"
    for match in text.take(
        rf"(?:(?:estados?|ufs?) (?:d[eoa] )?|(?:em|n[oa]|d[eoa]) )({code_pattern}(?:(?:,| e) {code_pattern}\b)*)"
    ):
        yield from (("state", code.upper()) for code in re.findall(r"\w\w", match[1]))
    yield from (
        ("state", match[0])
        for match in text.take(words.STATE_CODE_PATTERN, as_written=True)
    )

    weekday_names = [words.plain(name) for name in WEEKDAYS]
    for match in text.take(
        f"entre {words.WEEKDAY_PATTERN} e {words.WEEKDAY_PATTERN}|{words.WEEKDAY_PATTERN}(?: (?:a|ao|ate) {words.WEEKDAY_PATTERN})?"
    ):
        bounds = [weekday_names.index(name) for name in match.groups() if name]
        start, end = bounds[0], bounds[-1]
        yield from (
            ("weekday", WEEKDAYS[(start + offset) % 7])
            for offset in range((end - start) % 7 + 1)
        )
    yield from (
        ("weekday", name)
        for _, group in text.take_terms(words.WEEKDAY_GROUPS)
        for name in group
    )


def catalog_names(read_mart: ReadMart, column: str, text: str) -> list[str]:
    """Return the catalog's categories or brands found in ``text``, with the most frequent spellings first."""
    collated_column = f"{column} COLLATE UNICODE_CI_AI"
    predicate = f"{column} RLIKE '^\\\\S(.*\\\\S)?$' AND contains({quoted(text)}, {collated_column})"
    name_counts = (
        read_mart(specs.GOLD_CATALOG_SALES)
        .groupBy(column)
        .count()
        .filter(predicate)
        .collect()
    )
    return [
        name
        for name, _ in sorted(name_counts, key=lambda row: (-row["count"], row[column]))
    ]


def answer_question(
    question: str, read_mart: ReadMart, today: date = EXPORT_DATE
) -> tuple[str, DataFrame]:
    """Return the SQL generated for a question, and its result."""
    parsed, result_df = _execute_question(question, read_mart, today)
    return parsed.sql(), result_df


def build_answer_report(
    questions: Iterable[str], read_mart: ReadMart, today: date = EXPORT_DATE
) -> DataFrame:
    """Union the answers in long format: ``question``, ``query``, and one ``value`` per ``subject`` and ``measure``."""
    answer_dfs = []
    for question in questions:
        parsed, result_df = _execute_question(question, read_mart, today)
        labels = (
            ", ".join(f"coalesce(string({name}), '?')" for name in parsed.dimensions)
            or "'total'"
        )
        unpivot_expr = explode_rows(
            {"measure": quoted(name), "value": money.to_amount(name)}
            for name in parsed.headings
        )
        metadata_exprs = [
            f"{quoted(question)} AS question",
            f"{quoted(parsed.sql())} AS query",
        ]
        answer_dfs.append(
            result_df.selectExpr(
                *metadata_exprs, f"concat_ws(' | ', {labels}) AS subject", unpivot_expr
            )
        )
    return union_all(answer_dfs)


def build_numbered_answers(
    questions: Iterable[str], read_mart: ReadMart, today: date = EXPORT_DATE
) -> DataFrame:
    """Answer scalar or global top-N questions, returning a label and value per ``question_id`` and ``position``."""
    answer_dfs = []
    for question_id, question in enumerate(questions, 1):
        parsed, result_df = _execute_question(question, read_mart, today)
        ranking = parsed.ranking
        if parsed.dimensions and (not ranking or ranking.per):
            raise QuestionError(
                f"{question!r} asks for more than a figure or a top list"
            )
        value = f"double({parsed.headings[0]})"
        label = f"string({[*parsed.dimensions, 'NULL'][0]})"
        sort_key = f"-{value}" if ranking and ranking.direction == "DESC" else value
        ranked_df = result_df.selectExpr(
            f"posexplode(sort_array(collect_list(struct({sort_key}, {label} AS label, {value} AS value))))"
        )
        columns = named(
            question_id=question_id,
            position="pos + 1",
            label="col.label",
            value="col.value",
        )
        answer_dfs.append(
            ranked_df.select(*columns, *named(query_text=quoted(parsed.sql())))
        )
    return union_all(answer_dfs)


def _execute_question(
    question: str, read_mart: ReadMart, today: date
) -> tuple[ParsedQuestion, DataFrame]:
    parsed = parse_question(question, today, partial(catalog_names, read_mart))
    mart_df = read_mart(parsed.mart)
    return parsed, mart_df.sparkSession.sql(parsed.sql("{mart}"), mart=mart_df)
