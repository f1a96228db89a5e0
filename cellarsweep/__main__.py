from cellarsweep.cli import main

main()
