"""``python -m tallyloom.llm``, and the script to give to ``spark-submit``."""

from tallyloom.llm.commands import main

if __name__ == "__main__":
    main()
