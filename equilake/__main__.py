from equilake.cli import main

main()
