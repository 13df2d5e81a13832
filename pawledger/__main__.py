"""Entry point for ``python -m pawledger`` and for ``spark-submit``."""

from pawledger.cli import main

if __name__ == "__main__":
    main()
