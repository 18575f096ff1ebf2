import sys

from spark_filesets.cli import main

if __name__ == "__main__":
    sys.exit(main())
