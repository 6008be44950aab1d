from playmart.cli import main

main()
