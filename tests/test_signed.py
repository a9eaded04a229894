"""Numbers with a sign, which the stored tables hardly have."""

from datetime import date

from blotter.plans import months


def test_offences_keep_the_rank_of_the_year_before(spark):
    # Offence c is first in 2012 after a year without it; ties go to the smaller code.
    counts = {(2010, "a"): 2, (2010, "b"): 2, (2011, "b"): 3, (2010, "c"): 1, (2012, "c"): 2, (2012, "b"): 1}
    rows = [("+1" if i % 2 else "01", date(year, 5, 1), code) for (year, code), n in counts.items() for i in range(n)]
    found = months.offence_ranking_sql(spark, spark.createDataFrame(rows, "area string, date_rptd date, crm_cd string"))
    assert [(r.year, r["rank"], r.crm_cd, r.crime_total, r.previous_rank) for r in found.collect()] == [
        (2010, 1, "a", 2, None), (2010, 2, "b", 2, None), (2010, 3, "c", 1, None),
        (2011, 1, "b", 3, 2), (2012, 1, "c", 2, None), (2012, 2, "b", 1, 1),
    ]
