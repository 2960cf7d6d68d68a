from tiercraft.cli import main
from tiercraft.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
