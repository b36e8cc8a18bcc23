"""Population analyses over the research tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def era_summary(eras: DataFrame, concept: DataFrame) -> DataFrame:
    """Per ingredient: eras, exposures, mean and longest era and who holds it."""
    length = F.datediff("drug_era_end_date", "drug_era_start_date") + 1
    e = eras.withColumn("_len", length)
    order = F.struct((-F.col("_len")).alias("l"), F.col("person_source_value"), F.col("drug_era_start_date"))
    per = e.groupBy("drug_concept_id").agg(
        F.count(F.lit(1)).alias("eras"),
        F.sum("drug_exposure_count").alias("exposures"),
        F.avg("_len").alias("mean_days"),
        F.max("_len").alias("longest_days"),
        F.min_by("person_source_value", order).alias("longest_person"),
    )
    names = concept.select(F.col("concept_id").alias("drug_concept_id"), F.col("concept_name").alias("ingredient_name"))
    return per.join(names, "drug_concept_id", "left").select(
        F.col("drug_concept_id").cast("long"), "ingredient_name", F.col("eras").cast("long"),
        F.col("exposures").cast("long"), F.col("mean_days").cast("double"), F.col("longest_days").cast("int"),
        "longest_person",
    )


def routing_summary(facts: DataFrame) -> DataFrame:
    """Rows loaded per (source resource type, target table)."""
    return facts.groupBy("resource_type", "target_table").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def prevalence(persons: DataFrame, periods: DataFrame, conditions: DataFrame, sets: dict[str, DataFrame]) -> DataFrame:
    """Share of people with a diagnosis in each concept set, overall and among the observed.

    ``observed`` people have an observation period of at least 365 days.
    Each person is flagged once per set (semi-joins on the person key), and a
    single aggregate then counts every share.
    """
    people = persons.select("person_source_value").distinct()
    span = F.datediff("observation_period_end_date", "observation_period_start_date")
    observed = periods.where(span >= 365).select("person_source_value").distinct().withColumn("observed", F.lit(True))
    flagged = people.join(observed, "person_source_value", "left")
    names = list(sets)
    for i, name in enumerate(names):
        cases = conditions.join(sets[name].select("concept_id").distinct(), "concept_id", "left_semi").select(
            "person_source_value").distinct().withColumn(f"case{i}", F.lit(True))
        flagged = flagged.join(cases, "person_source_value", "left")
    obs = F.coalesce(F.col("observed"), F.lit(False))
    aggs = [F.count(F.lit(1)).alias("all_persons"), F.count_if(obs).alias("observed_persons")]
    for i in range(len(names)):
        case = F.coalesce(F.col(f"case{i}"), F.lit(False))
        aggs += [F.count_if(case).alias(f"cases{i}"), F.count_if(case & obs).alias(f"obs_cases{i}")]
    row = flagged.agg(*aggs)
    stacked = ", ".join(f"'{n}', cases{i}, obs_cases{i}" for i, n in enumerate(names))
    out = row.selectExpr(f"stack({len(names)}, {stacked}) as (condition, cases, observed_cases)", "all_persons", "observed_persons")
    return out.select(
        "condition", F.col("cases").cast("long"), F.col("all_persons").cast("long"),
        F.coalesce(F.try_divide(F.col("cases") * 100.0, F.col("all_persons")), F.lit(0.0)).alias("pct_all"),
        F.col("observed_cases").cast("long"), F.col("observed_persons").cast("long"),
        F.coalesce(F.try_divide(F.col("observed_cases") * 100.0, F.col("observed_persons")), F.lit(0.0)).alias("pct_observed"),
    )


def observation_summary(periods: DataFrame) -> DataFrame:
    """Mean years observed, shortest span in days, and people observed under a year.

    Both end days are observed. A year is over 365 days after the start, as for
    cohorts and ``prevalence``.
    """
    days = F.datediff("observation_period_end_date", "observation_period_start_date") + 1
    return periods.agg(
        F.count(F.lit(1)).cast("long").alias("persons"),
        (F.avg(days) / 365.25).alias("mean_years_observed"),
        F.min(days).cast("int").alias("min_days_observed"),
        F.count_if(days <= 365).cast("long").alias("persons_under_one_year"),
    )


def index_date_cohort(conditions: DataFrame, concepts: DataFrame, persons: DataFrame, periods: DataFrame, min_age: int = 18) -> DataFrame:
    """People with an earliest diagnosis, adult at that date, observed across a year boundary."""
    first = conditions.join(concepts.select("concept_id").distinct(), "concept_id", "left_semi").groupBy(
        "person_source_value"
    ).agg(F.min("start_date").alias("index_date"))
    j = first.join(persons.select("person_source_value", "year_of_birth"), "person_source_value").join(
        periods.select("person_source_value", "observation_period_start_date", "observation_period_end_date"),
        "person_source_value",
    )
    keep = (F.year("index_date") - F.col("year_of_birth") >= min_age) & (
        F.year("observation_period_end_date") - F.year("observation_period_start_date") >= 1
    )
    return j.where(keep).select(
        "person_source_value", "index_date", (F.year("index_date") - F.col("year_of_birth")).cast("int").alias("age_at_index"),
        "observation_period_start_date", "observation_period_end_date",
    )


def _named(rows: DataFrame, concept: DataFrame, *columns: str) -> DataFrame:
    """Add columns of ``concept`` by ``concept_id``, null for ids that it lacks."""
    return rows.join(concept.select("concept_id", *columns), "concept_id", "left")


def cohort_characteristics(cohorts: DataFrame, facts: DataFrame, concept: DataFrame, days_before: int = 365) -> DataFrame:
    """How many members of each cohort have each concept on record in the days up to their entry.

    ``cohorts`` has ``cohort, person_source_value, cohort_start_date``; ``facts``
    has ``person_source_value, concept_id, start_date``.  Facts are reduced to
    one row per person, concept and day before they meet the members.
    """
    days = facts.where(F.col("concept_id") != 0).select("person_source_value", "concept_id", "start_date").distinct()
    entry = F.col("cohort_start_date")
    baseline = cohorts.join(days, "person_source_value").where(F.col("start_date").between(F.date_sub(entry, days_before), entry))
    found = baseline.groupBy("cohort", "concept_id").agg(F.count_distinct("person_source_value").alias("people"))
    sizes = cohorts.groupBy("cohort").agg(F.count_distinct("person_source_value").alias("cohort_people"))
    return _named(found.join(sizes, "cohort"), concept, "concept_name").select(
        "cohort", F.col("concept_id").cast("long"), "concept_name", "people", "cohort_people",
        (F.col("people") * 100.0 / F.col("cohort_people")).cast("double").alias("percent"),
    )


def concept_usage(facts: DataFrame, concept: DataFrame, ancestor: DataFrame) -> DataFrame:
    """Facts and people per concept, for the concept alone and with everything beneath it.

    Facts are counted per concept and person first, so only those counts meet
    the hierarchy.
    """
    per_person = facts.where(F.col("concept_id") != 0).groupBy(F.col("concept_id").cast("long").alias("used"), "person_source_value").agg(
        F.count(F.lit(1)).alias("n"))
    own = per_person.groupBy("used").agg(F.sum("n").alias("records"), F.count(F.lit(1)).alias("persons"))
    above = ancestor.select(F.col("descendant_concept_id").alias("used"), F.col("ancestor_concept_id").alias("concept_id"))
    above = above.join(own, "used", "left_semi").union(own.select("used", "used")).distinct()
    tree = per_person.join(above, "used").groupBy("concept_id", "person_source_value").agg(F.sum("n").alias("n")).groupBy("concept_id").agg(
        F.sum("n").alias("tree_records"), F.count(F.lit(1)).alias("tree_persons"))
    counts = tree.join(own.withColumnRenamed("used", "concept_id"), "concept_id", "left").na.fill(0, ["records", "persons"])
    return _named(counts, concept, "concept_name", "domain_id", "standard_concept").select(
        "concept_id", "concept_name", "domain_id", "standard_concept", "records", "persons", "tree_records", "tree_persons")


def incidence_rates(persons: DataFrame, periods: DataFrame, diagnoses: DataFrame, seeds: list[int], washout_days: int = 365) -> DataFrame:
    """New diagnoses per 1,000 person-years at risk, by diagnosis, calendar year and gender.

    ``diagnoses`` has ``seed_id, person_source_value, start_date``.  A person is
    at risk from ``washout_days`` after the start of observation until the first
    diagnosis or the end of observation, both days included.
    """
    first = diagnoses.groupBy("seed_id", "person_source_value").agg(F.min("start_date").alias("diagnosed"))
    people = persons.select("person_source_value", "gender_concept_id").join(periods, "person_source_value")
    people = people.withColumn("seed_id", F.explode(F.array(*[F.lit(s).cast("long") for s in seeds])))
    risk = people.join(first, ["seed_id", "person_source_value"], "left").select(
        "seed_id", "gender_concept_id", "diagnosed",
        F.date_add("observation_period_start_date", washout_days).alias("from"),
        F.least("diagnosed", "observation_period_end_date").alias("to"),
    ).where(F.col("from") <= F.col("to"))
    years = risk.withColumn("year", F.explode(F.sequence(F.year("from"), F.year("to"))))
    first_day = F.greatest("from", F.make_date("year", F.lit(1), F.lit(1)))
    last_day = F.least("to", F.make_date("year", F.lit(12), F.lit(31)))
    rates = years.groupBy("seed_id", "year", "gender_concept_id").agg(
        F.count(F.lit(1)).alias("persons"),
        F.sum(F.datediff(last_day, first_day) + 1).alias("person_days"),
        F.count_if(F.col("diagnosed").between(first_day, last_day)).alias("cases"),
    )
    return rates.withColumn("rate_per_1000_years", (F.col("cases") * F.lit(365250.0).cast("double") / F.col("person_days")))


def treatment_pathways(cohorts: DataFrame, exposures: DataFrame) -> DataFrame:
    """The ingredients that cohort members start after entry, in order, with how many people share each sequence.

    ``exposures`` has ``person_source_value, ingredient_concept_id, start_date``.
    An ingredient is new if the person's first exposure to it lies within the
    cohort period; members who start nothing have the empty pathway.
    """
    first = exposures.groupBy("person_source_value", "ingredient_concept_id").agg(F.min("start_date").alias("first_day"))
    members = cohorts.join(first, "person_source_value", "left")
    new = F.col("first_day").between(F.col("cohort_start_date"), F.col("cohort_end_date"))
    steps = members.groupBy("cohort", "person_source_value", "cohort_start_date").agg(
        F.sort_array(F.collect_list(F.when(new, F.struct("first_day", "ingredient_concept_id")))).alias("steps"))
    return steps.select(
        "cohort", F.array_join(F.col("steps.ingredient_concept_id").cast("array<string>"), ">").alias("pathway"),
        F.datediff(F.get(F.col("steps.first_day"), 0), "cohort_start_date").alias("days"),
    ).groupBy("cohort", "pathway").agg(F.count(F.lit(1)).alias("people"), F.avg("days").alias("mean_days_to_first"))
