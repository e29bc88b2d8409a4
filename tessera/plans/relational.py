"""Relational workload over programmers, their studies and their packages.

Tables: ``programmers`` (pname unique, dob, doj, gender, prof1, prof2, salary),
``studies`` (pname, institute, course, course_fee; a programmer may have
several rows) and ``packages`` (pname, title, develop_in, scost, dcost, sold).
Revenue of a package is ``scost * sold``. Constants of the original questions
are parameters with the same defaults.

Scale notes. Membership tests ("packages by programmers who ...") are
left-semi joins, which never multiply package rows. Scalar subqueries (the
best-paid man, the mean fee, the smallest cost gap) are one-row aggregates
joined back as a broadcast of exactly one row. Pair questions use
:mod:`tessera.operators.pairs`, which splits large groups over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.pairs import pairs_sharing_value, repeat_per_partner
from tessera.sources.tables import read_table

PACKAGE_COLUMNS = ["pname", "title", "develop_in", "scost", "dcost", "sold"]
PROGRAMMER_COLUMNS = ["pname", "dob", "doj", "gender", "prof1", "prof2", "salary"]


def _scalar(df: DataFrame, expr, name: str) -> DataFrame:
    """A one-row, one-column DataFrame, broadcast when joined (its size is one row)."""
    return F.broadcast(df.agg(expr.alias(name)))


def revenue() -> F.Column:
    return F.col("scost") * F.col("sold")


def programmer_ages(programmers: DataFrame, as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Age as whole 365-day years from dob to ``as_of`` (leap days not corrected)."""
    days = F.datediff(F.lit(as_of), F.col("dob"))
    return programmers.select("pname", F.floor(days / F.lit(365)).cast("int").alias("age"))


def language_package_stats(packages: DataFrame) -> DataFrame:
    """Per development language: count, mean price (2 dp), revenue, top development cost."""
    return packages.groupBy("develop_in").agg(
        F.count(F.lit(1)).alias("package_count"),
        F.round(F.avg("scost"), 2).alias("avg_scost"),
        F.sum(revenue()).alias("revenue"),
        F.max("dcost").alias("max_dcost"),
    )


def course_enrolment(studies: DataFrame) -> DataFrame:
    return studies.groupBy("institute", "course").agg(F.count(F.lit(1)).alias("enrolment"))


def course_fee_stats(studies: DataFrame, lo: int = 6000, hi: int = 9000) -> DataFrame:
    return studies.agg(
        F.min("course_fee").cast("int").alias("lowest_fee"),
        F.avg("course_fee").alias("avg_fee"),
        F.count_if(F.col("course_fee").between(lo, hi)).alias("fees_in_range"),
    )


def students_of_course(studies: DataFrame, course: str = "DAP") -> DataFrame:
    return studies.where(F.col("course") == course).select("pname")


def born_in_month(programmers: DataFrame, month: int = 1) -> DataFrame:
    return programmers.where(F.month("dob") == month).select("pname", "dob")


def most_prolific_author(packages: DataFrame) -> DataFrame:
    """One row: the pname with the most package rows, ties to the smallest pname."""
    counts = packages.groupBy("pname").agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.desc("_n"), F.asc("pname")).limit(1).select("pname")


def packages_by_author(packages: DataFrame, author: str | None = None) -> DataFrame:
    """Every package of ``author`` under report names; default: the most prolific author."""
    if author is None:
        chosen = packages.join(F.broadcast(most_prolific_author(packages)), "pname", "left_semi")
    else:
        chosen = packages.where(F.col("pname") == author)
    return chosen.select(
        F.col("title").alias("program_name"),
        F.col("develop_in").alias("programming_language"),
        F.col("scost").alias("selling_cost"),
        F.col("dcost").alias("development_cost"),
        F.col("sold").alias("copies_sold"),
    )


def packages_over_revenue(packages: DataFrame, x: float = 2000) -> DataFrame:
    return packages.select(*PACKAGE_COLUMNS, revenue().alias("revenue")).where(F.col("revenue") > x)


def packages_recovering_cost(packages: DataFrame) -> DataFrame:
    return packages.where(revenue() >= F.col("dcost")).select(*PACKAGE_COLUMNS)


def programmers_knowing(programmers: DataFrame, lang: str = "C") -> DataFrame:
    return programmers.where((F.col("prof1") == lang) | (F.col("prof2") == lang)).select(*PROGRAMMER_COLUMNS)


def language_knowledge_counts(programmers: DataFrame) -> DataFrame:
    """Knowing COBOL or PASCAL; knowing neither PASCAL nor C, by the literal test and as meant.

    The literal test checks the second skill with IN (so it counts people whose
    second skill IS one of the two); the meant test excludes both skills.
    """
    p1, p2 = F.col("prof1"), F.col("prof2")
    return programmers.agg(
        F.count_if(p1.isin("COBOL", "PASCAL") | p2.isin("COBOL", "PASCAL")).alias("know_cobol_or_pascal"),
        F.count_if(~p1.isin("PASCAL", "C") & p2.isin("C", "PASCAL")).alias("neither_as_written"),
        F.count_if(~p1.isin("PASCAL", "C") & ~p2.isin("PASCAL", "C")).alias("neither_as_asked"),
    )


def top_institute(studies: DataFrame) -> DataFrame:
    """One row: the institute with the most study rows, ties to the smallest name."""
    counts = studies.groupBy("institute").agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.desc("_n"), F.asc("institute")).limit(1).select("institute")


def packages_from_top_institute(
    programmers: DataFrame, studies: DataFrame, packages: DataFrame, lang: str = "DBASE", gender: str = "M"
) -> DataFrame:
    """Packages in ``lang`` by ``gender`` programmers who studied at the top institute.

    Semi joins keep each package row once however many study rows match.
    """
    at_top = studies.join(F.broadcast(top_institute(studies)), "institute", "left_semi").select("pname")
    authors = programmers.where(F.col("gender") == gender).select("pname").join(at_top, "pname", "left_semi")
    return packages.where(F.col("develop_in") == lang).join(authors, "pname", "left_semi").select(*PACKAGE_COLUMNS)


def packages_by_birth_cohort(programmers: DataFrame, packages: DataFrame) -> DataFrame:
    born = F.year("dob")
    cohort = programmers.where(
        ((F.col("gender") == "M") & (born < 1965)) | ((F.col("gender") == "F") & (born > 1975))
    ).select("pname")
    return packages.join(cohort, "pname", "left_semi").select(*PACKAGE_COLUMNS)


def packages_by_top_earners(programmers: DataFrame, packages: DataFrame) -> DataFrame:
    """Package rows by women paid more than the best-paid man (0 with no man)."""
    best_man = _scalar(programmers.where(F.col("gender") == "M"), F.max("salary"), "_m")
    women = programmers.where(F.col("gender") == "F").crossJoin(best_man)
    earners = women.where(F.col("_m").isNotNull() & (F.col("salary") > F.col("_m"))).select("pname")
    return packages.join(earners, "pname", "left_semi").agg(F.count(F.lit(1)).alias("package_count"))


def cheapest_package_author(studies: DataFrame, packages: DataFrame) -> DataFrame:
    """Institute(s) and package count of the author of the lowest-dcost package."""
    author = packages.orderBy(F.asc("dcost"), F.asc("pname")).limit(1).select("pname")
    count = packages.join(F.broadcast(author), "pname", "left_semi").groupBy("pname").agg(
        F.count(F.lit(1)).alias("package_count")
    )
    return studies.join(F.broadcast(count), "pname").select("pname", "institute", "package_count")


def packages_outside_proficiency(programmers: DataFrame, packages: DataFrame) -> DataFrame:
    joined = packages.join(programmers.select("pname", "prof1", "prof2"), "pname")
    return joined.where(
        (F.col("develop_in") != F.col("prof1")) & (F.col("develop_in") != F.col("prof2"))
    ).select("pname", "title")


def joined_same_day(programmers: DataFrame) -> DataFrame:
    """Each programmer once per colleague who joined the same day (no pairs built)."""
    return repeat_per_partner(programmers.select("pname", "doj"), "doj").select("pname", "doj")


def same_second_proficiency(programmers: DataFrame) -> DataFrame:
    """Unordered pairs of programmers sharing prof2, with the shared skill."""
    pairs = pairs_sharing_value(programmers, "prof2", "pname")
    return pairs.select(F.col("id_a").alias("pname_a"), F.col("id_b").alias("pname_b"), F.col("prof2").alias("skill"))


def revenue_by_institute(studies: DataFrame, packages: DataFrame) -> DataFrame:
    """Revenue per institute over all (study row, package row) pairs of an author.

    Both sides are reduced per author before the join: revenue per pname, and
    study rows per (pname, institute). The join then multiplies totals instead
    of building every pair.
    """
    per_author = packages.groupBy("pname").agg(F.sum(revenue()).alias("_rev"))
    per_study = studies.groupBy("pname", "institute").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        per_study.join(per_author, "pname")
        .groupBy("institute")
        .agg(F.sum(F.col("_rev") * F.col("_rows")).alias("revenue"))
        .orderBy("revenue", "institute")
    )


def copies_at_smallest_cost_gap(packages: DataFrame) -> DataFrame:
    gap = F.col("dcost") - F.col("scost")
    g = _scalar(packages, F.min(gap), "_g")
    return packages.crossJoin(g).where(gap == F.col("_g")).select("pname", "title", "sold")


def courses_near_avg_fee(studies: DataFrame, band: float = 1000) -> DataFrame:
    a = _scalar(studies, F.avg("course_fee"), "_a")
    fee = F.col("course_fee")
    return studies.crossJoin(a).where(
        (fee >= F.col("_a") - F.lit(band)) & (fee <= F.col("_a") + F.lit(band))
    ).select("course", "course_fee")


def best_selling_package(packages: DataFrame) -> DataFrame:
    return packages.orderBy(F.desc("sold"), F.asc("pname"), F.asc("title")).limit(1).select("pname", "title", "sold")


# --------------------------------------------------------------------------- jobs over a table folder


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def run_programmer_ages(spark, base):
    return programmer_ages(_t(spark, base, "programmers"))


def run_language_package_stats(spark, base):
    return language_package_stats(_t(spark, base, "packages"))


def run_course_enrolment(spark, base):
    return course_enrolment(_t(spark, base, "studies"))


def run_course_fee_stats(spark, base):
    return course_fee_stats(_t(spark, base, "studies"))


def run_students_of_course(spark, base):
    return students_of_course(_t(spark, base, "studies"))


def run_born_in_month(spark, base):
    return born_in_month(_t(spark, base, "programmers"))


def run_packages_by_author(spark, base):
    return packages_by_author(_t(spark, base, "packages"))


def run_packages_over_revenue(spark, base):
    return packages_over_revenue(_t(spark, base, "packages"))


def run_packages_recovering_cost(spark, base):
    return packages_recovering_cost(_t(spark, base, "packages"))


def run_programmers_knowing(spark, base):
    return programmers_knowing(_t(spark, base, "programmers"))


def run_language_knowledge_counts(spark, base):
    return language_knowledge_counts(_t(spark, base, "programmers"))


def run_packages_from_top_institute(spark, base):
    return packages_from_top_institute(
        _t(spark, base, "programmers"), _t(spark, base, "studies"), _t(spark, base, "packages")
    )


def run_packages_by_birth_cohort(spark, base):
    return packages_by_birth_cohort(_t(spark, base, "programmers"), _t(spark, base, "packages"))


def run_packages_by_top_earners(spark, base):
    return packages_by_top_earners(_t(spark, base, "programmers"), _t(spark, base, "packages"))


def run_cheapest_package_author(spark, base):
    return cheapest_package_author(_t(spark, base, "studies"), _t(spark, base, "packages"))


def run_packages_outside_proficiency(spark, base):
    return packages_outside_proficiency(_t(spark, base, "programmers"), _t(spark, base, "packages"))


def run_joined_same_day(spark, base):
    return joined_same_day(_t(spark, base, "programmers"))


def run_same_second_proficiency(spark, base):
    return same_second_proficiency(_t(spark, base, "programmers"))


def run_revenue_by_institute(spark, base):
    return revenue_by_institute(_t(spark, base, "studies"), _t(spark, base, "packages"))


def run_copies_at_smallest_cost_gap(spark, base):
    return copies_at_smallest_cost_gap(_t(spark, base, "packages"))


def run_courses_near_avg_fee(spark, base):
    return courses_near_avg_fee(_t(spark, base, "studies"))


def run_best_selling_package(spark, base):
    return best_selling_package(_t(spark, base, "packages"))


# --------------------------------------------------------------------------- reservations


def reservation_cost_by_type(reservations: DataFrame, rooms: DataFrame, tickets: DataFrame) -> DataFrame:
    """Total reservation cost for every ticket type in ``tickets``, 0 when none.

    Each reservation is charged room price x nights plus the ticket price, once
    per room of its room type. Nights and rooms are summed up first, so that the
    join sees one row per ticket and room type, however many reservations there
    are. Rooms without a price and reservations without nights cost nothing.
    """
    per_room_type = rooms.where("base_price IS NOT NULL").groupBy("room_type").agg(
        F.sum(F.col("base_price").cast("decimal(18,2)")).alias("_prices"), F.count(F.lit(1)).alias("_rooms")
    )
    stays = reservations.where("stay_duration IS NOT NULL").groupBy("ticket_type", "room_type").agg(
        F.sum(F.col("stay_duration").cast("long")).alias("_nights"), F.count(F.lit(1)).alias("_stays")
    )
    priced = tickets.select("ticket_type", F.col("ticket_price").cast("decimal(18,2)").alias("_ticket"))
    cost = F.col("_nights") * F.col("_prices") + F.col("_stays") * F.col("_rooms") * F.col("_ticket")
    costs = stays.join(per_room_type, "room_type").join(priced, "ticket_type").groupBy("ticket_type").agg(F.sum(cost).alias("_t"))
    return priced.select("ticket_type").distinct().join(costs, "ticket_type", "left").select(
        "ticket_type", F.coalesce(F.col("_t"), F.lit(0)).cast("decimal(38,2)").alias("total_cost")
    )


def reservation_cost(reservations: DataFrame, rooms: DataFrame, tickets: DataFrame, ticket_type: str) -> DataFrame:
    """Total cost of the reservations of one ticket type, as :func:`reservation_cost_by_type` has it; 0 for an unknown type."""
    wanted = F.col("ticket_type") == ticket_type
    total = reservation_cost_by_type(reservations.where(wanted), rooms, tickets.where(wanted)).agg(F.sum("total_cost").alias("_t"))
    return total.select(
        F.lit(ticket_type).alias("ticket_type"),
        F.coalesce(F.col("_t"), F.lit(0)).cast("decimal(38,2)").alias("total_cost"),
    )


def run_reservation_cost(spark, base, ticket_type: str = "PREMIUM"):
    return reservation_cost(*(_t(spark, base, n) for n in ("reservations", "rooms", "tickets")), ticket_type)


def run_reservation_cost_by_type(spark, base):
    return reservation_cost_by_type(*(_t(spark, base, n) for n in ("reservations", "rooms", "tickets")))
