"""Display labels as column expressions: day and month names, unknown
codes, percentage shares and the journal's period label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO weekday names, Monday (1) to Sunday (7).
WEEKDAY_NAMES = {
    "en": ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"],
    # Russian, lower case, standalone form.
    "ru": ["понедельник", "вторник", "среда", "четверг", "пятница", "суббота", "воскресенье"],
}

# Russian month names, January to December, lower case, standalone form.
MONTH_NAMES_RU = [
    "январь",
    "февраль",
    "март",
    "апрель",
    "май",
    "июнь",
    "июль",
    "август",
    "сентябрь",
    "октябрь",
    "ноябрь",
    "декабрь",
]

# Word that follows the year in a Russian period label ("of the year").
YEAR_WORD_RU = "года"

# Shown instead of a name when a dictionary does not list a code.
UNKNOWN_CODE_TEMPLATE = {"en": "Unknown code (%s)", "ru": "Неизвестный код (%s)"}


def _name_from_list(names: list[str], number: Column) -> Column:
    """1-based lookup; any number outside the list gives NULL."""
    return F.get(F.array(*[F.lit(n) for n in names]), number.cast("int") - 1)


def weekday_name(day_of_week: Column, lang: str = "en") -> Column:
    """Name of an ISO weekday (1 = Monday); NULL outside 1-7."""
    return _name_from_list(WEEKDAY_NAMES[lang], day_of_week)


def month_name_ru(month: Column) -> Column:
    """Russian name of a month 1-12; NULL outside that range."""
    return _name_from_list(MONTH_NAMES_RU, month)


def unknown_code(code: Column, lang: str = "en") -> Column:
    return F.format_string(UNKNOWN_CODE_TEMPLATE[lang], code)


def period_label(first_period: Column, last_period: Column) -> Column:
    """'<month> <year> года - <month> <year> года' for two yyyymm periods."""

    def part(period: Column) -> Column:
        return F.concat_ws(
            " ",
            month_name_ru(period % 100),
            (period / 100).cast("int").cast("string"),
            F.lit(YEAR_WORD_RU),
        )

    return F.concat_ws(" - ", part(first_period), part(last_period))


def run_date_text(run_date: Column | None = None) -> Column:
    """A run date as dd.MM.yyyy, today's date by default."""
    return F.date_format(run_date if run_date is not None else F.current_date(), "dd.MM.yyyy")


def share_basis_points(part: Column, total: Column) -> Column:
    """|part| / total in basis points, rounded half up with exact decimal
    arithmetic for any pair of longs; NULL unless total > 0."""
    whole, of = part.cast("decimal(20,0)"), total.cast("decimal(20,0)")
    doubled = (F.abs(whole) * 20000 + of).cast("decimal(27,0)")
    # Zero is made NULL before dividing, as both branches may be evaluated.
    twice = F.nullif(F.greatest(of * 2, F.lit(0)), F.lit(0)).cast("decimal(22,0)")
    return ((doubled - doubled % twice) / twice).try_cast("bigint")


def percent_share(part: Column, total: Column) -> Column:
    """Share of part in total as text with two decimals, e.g. '3.13%'.

    A negative part keeps its sign unless it rounds to zero; a total that is
    not positive gives NULL.
    """
    bp = share_basis_points(part, total)
    sign = F.when((part < 0) & (bp > 0), F.lit("-")).otherwise(F.lit(""))
    text = F.concat(
        sign,
        (bp / 100).cast("bigint").cast("string"),
        F.lit("."),
        F.lpad((bp % 100).cast("string"), 2, "0"),
        F.lit("%"),
    )
    return F.when(bp.isNotNull(), text)
