"""Date parsing for Portuguese questions: days, months, years, ranges and periods relative to today."""

from calendar import monthrange
from collections.abc import Iterator
from datetime import date, timedelta

from balcao.functions.calendar import day, is_in_period
from balcao.reports import vocabulary as words
from balcao.reports.wording import QuestionError, QuestionText

_DATE_PATTERN = r"(\d\d?)/(\d\d?)/(\d{4})"
_MONTH_PATTERN = f"({'|'.join(words.MONTHS)})(?: de (\\d{{4}}))?"
_ONE_DAY = timedelta(days=1)


def parse_period_conditions(text: QuestionText, today: date) -> Iterator[str]:
    """Yield SQL conditions on ``sale_date``. Periods are combined with OR; "desde" and "ate" bound all of them."""
    periods = [
        _date_range_condition(
            _parse_date(*match.groups()[:3]), _parse_date(*match.groups()[3:])
        )
        for match in text.take(
            rf"(?:entre(?= \S+ e )|de(?= \S+ a)) {_DATE_PATTERN} (?:e|a|ate) {_DATE_PATTERN}"
        )
    ]
    for match in text.take(rf"(desde|a partir de|ate) {_DATE_PATTERN}"):
        yield f"sale_date {'<=' if match[1] == 'ate' else '>='} {day(_parse_date(*match.groups()[1:]))}"
    periods += [
        f"sale_date = {day(_parse_date(*match.groups()))}"
        for match in text.take(f"(?:dias? )?{_DATE_PATTERN}")
    ]
    periods += [*_parse_relative_periods(text, today), *_parse_month_periods(text)]
    for match in text.take(r"(?:em|de|n[oa]s? anos? de) (\d{4}(?:(?:,| e) \d{4})*)"):
        if periods:
            raise QuestionError(
                f"{text.original!r} does not say clearly which period {match[1]} belongs to"
            )
        periods.append(f"year(sale_date) IN ({match[1].replace(' e', ',')})")
    if periods:
        yield f"({' OR '.join(periods)})"


def _parse_relative_periods(text: QuestionText, today: date) -> Iterator[str]:
    """Parse trailing windows ending today (last N days, weeks or months) and calendar periods like "mes passado"."""
    for match in text.take(
        rf"ultim[oa]s ({words.NUMBER_PATTERN}) (dias|semanas|meses)"
    ):
        count = words.number(match[1])
        days_per_unit = {"dias": 1, "semanas": 7}.get(match[2])
        exclusive_start = (
            today - count * days_per_unit * _ONE_DAY
            if days_per_unit
            else _subtract_months(today, count)
        )
        yield _date_range_condition(exclusive_start + _ONE_DAY, today)
    week_start = today - today.weekday() * _ONE_DAY
    month_start = today.replace(day=1)
    year_start = today.replace(month=1, day=1)
    periods_by_pattern = {
        "hoje": (today, today),
        "ontem": (today - _ONE_DAY, today - _ONE_DAY),
        "ultima semana": (today - 6 * _ONE_DAY, today),
        "ultimo mes": (_subtract_months(today, 1) + _ONE_DAY, today),
        "[nd]?esta semana": (week_start, today),
        "[nd]?este mes": (month_start, today),
        "[nd]?este ano": (year_start, today),
        "semana passada": (week_start - 7 * _ONE_DAY, week_start - _ONE_DAY),
        "mes passado": (_subtract_months(month_start, 1), month_start - _ONE_DAY),
        "(?<!do )ano passado": (
            _subtract_months(year_start, 12),
            year_start - _ONE_DAY,
        ),
    }
    matches = text.take_terms(periods_by_pattern)
    if matches and text.has(_MONTH_PATTERN):
        raise QuestionError(
            f"{text.original!r} must name the year of its month in digits"
        )
    yield from (_date_range_condition(*period) for _, period in matches)


def _parse_month_periods(text: QuestionText) -> Iterator[str]:
    """Parse month ranges and lists into SQL conditions.

    A year also applies to the months listed before it. A list or range that crosses a year boundary starts in the
    previous year.
    """
    for match in text.take(
        rf"(?:entre {_MONTH_PATTERN} e|de {_MONTH_PATTERN} (?:a|ate)) {_MONTH_PATTERN}"
    ):
        start_name, start_year = match.groups()[:2] if match[1] else match.groups()[2:4]
        (_, start_month), (end_year, end_month) = _infer_years(
            [(start_name, None), match.groups()[4:]]
        )
        if end_year:
            yield _date_range_condition(
                _parse_date(
                    1, start_month, start_year or end_year - (start_month > end_month)
                ),
                _month_end(end_year, end_month),
            )
        elif start_year:
            raise QuestionError(
                f"{text.original!r} does not say in which year its period ends"
            )
        else:
            yield f"pmod(month(sale_date) - {start_month}, 12) <= {(end_month - start_month) % 12}"
    for year, month in _infer_years(
        [
            match.groups()
            for match in text.take(f"(?:mes(?:es)? de )?{_MONTH_PATTERN}(?! a )")
        ]
    ):
        yield (
            _date_range_condition(_parse_date(1, month, year), _month_end(year, month))
            if year
            else f"month(sale_date) = {month}"
        )


def _infer_years(months: list[tuple[str, str | None]]) -> list[tuple[int | None, int]]:
    year_months: list[tuple[int | None, int]] = []
    for name, year in reversed(months):
        month, (next_year, next_month) = words.MONTHS.index(name) + 1, (
            year_months[0] if year_months else (None, 0)
        )
        year_months.insert(
            0,
            (
                (
                    int(year)
                    if year
                    else next_year and next_year - (month - next_month >= 6)
                ),
                month,
            ),
        )
    return year_months


def _month_end(year: int, month: int) -> date:
    return _parse_date(monthrange(year, month)[1], month, year)


def _subtract_months(base_date: date, months: int) -> date:
    year, month = divmod(12 * base_date.year + base_date.month - 1 - months, 12)
    month_end = _month_end(year, month + 1)
    return month_end.replace(day=min(base_date.day, month_end.day))


def _date_range_condition(start_date: date, end_date: date) -> str:
    if start_date > end_date:
        raise QuestionError(f"a period cannot run from {start_date} back to {end_date}")
    return is_in_period("sale_date", (start_date, end_date))


def _parse_date(day_of_month: int | str, month: int | str, year: int | str) -> date:
    try:
        return date(int(year), int(month), int(day_of_month))
    except ValueError as error:
        raise QuestionError(f"{day_of_month}/{month}/{year} is not a date") from error
