from tarnworks.cli import main

main()
