from swipewatch.cli import main

main()
