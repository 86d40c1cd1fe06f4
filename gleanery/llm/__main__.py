from gleanery.cli import get_module_jobs, main
from gleanery.llm import jobs

if __name__ == "__main__":
    main(subjects={"corpus": get_module_jobs(jobs)})
