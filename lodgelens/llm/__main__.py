"""The command line of the corpus jobs: ``python -m lodgelens.llm JOB FOLDER [options]``."""

from lodgelens.cli import main

if __name__ == "__main__":
    main(program="lodgelens.llm", modules=["lodgelens.llm.jobs"])
