"""Micro-batch tests for jobs on the profile topic. Profiles and login data are synthetic."""

from streamlens.streaming import estimates
from tests.support import timestamp_at, make_people_response, collect_sorted_rows


def test_email_sketches_merge_across_batches_with_bounded_size(topic, table):
    sketch_table = table("sketches")
    for day, start_id in [(1, 0), (0, 10_000), (1, 20_000)]:
        records = (
            {"email": f"{n}@example.com"} for n in range(start_id, start_id + 20_000)
        )
        topic.send(make_people_response(*records), time=timestamp_at(days=day))
        topic.run(estimates.start_email_sketches, sketch_table)
    counts_df = estimates.estimated_document_counts(sketch_table.read())
    (_, records, estimate), (_, total_records, total_estimate) = collect_sorted_rows(
        counts_df
    )
    assert (records, total_records) == (20_000, 60_000)
    assert abs(estimate - 20_000) < 1_000 and abs(total_estimate - 40_000) < 2_000
    assert all(
        len(sketch) < 17_000
        for (sketch,) in collect_sorted_rows(sketch_table.read(), "emails")
    )
