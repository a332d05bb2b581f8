"""``python -m trailflow.llm``: list the corpus jobs, or run one on a directory of tables."""

from trailflow.llm import queries
from trailflow.queries.__main__ import main

JOBS = {
    job.__name__: job
    for job in (
        queries.quality_verdicts,
        queries.quality_scores,
        queries.language_model_scores,
        queries.exact_duplicates,
        queries.near_duplicates,
        queries.personal_data,
        queries.token_round_trip,
        queries.packed_sequences,
        queries.archived_pages,
    )
}

if __name__ == "__main__":
    main(jobs=JOBS, command="python -m trailflow.llm")
