"""Command line: ``python -m movemart.llm JOB --data-dir DIR --output-dir DIR``."""

from movemart.cli import main
from movemart.llm import queries

JOBS = {
    job.__name__: job
    for job in (
        queries.converted_archives,
        queries.document_fingerprints,
        queries.masked_documents,
        queries.near_duplicate_groups,
        queries.personal_data_spans,
        queries.quality_verdicts,
        queries.source_mix,
        queries.texts_without_boilerplate,
        queries.token_checksums,
        queries.token_counts,
        queries.url_verdicts,
    )
}

if __name__ == "__main__":
    main(jobs=JOBS, program="movemart.llm")
