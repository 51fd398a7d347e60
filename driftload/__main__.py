import logging

from driftload.cli import main

if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("driftload").setLevel(logging.INFO)
    main()
