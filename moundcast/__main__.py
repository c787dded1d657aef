from moundcast.cli import main

main()
