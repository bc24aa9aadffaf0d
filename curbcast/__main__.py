from curbcast.cli import main

main()
