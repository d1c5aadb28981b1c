from shelfrank.cli import main
from shelfrank.llm import reports

if __name__ == "__main__":
    main(modules=[reports])
