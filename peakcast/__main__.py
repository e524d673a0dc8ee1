from peakcast.cli import main

main()
